-- Indexed and slug file tags of every catalog log, with slug collisions.
WITH cat AS (
    -- Current catalog: latest usable dump per account flattened to host and log rows.
    WITH d AS (
      SELECT dump_id, account_key AS dump_account, fetched_at,
             CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
      FROM catalog_dumps
    ), ok AS (
      SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
                        AND (j->>'response' IS NULL OR j->>'response' = 'ok')
    ), cur AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dump_account ORDER BY fetched_at DESC, dump_id DESC) AS rn
                     FROM ok) WHERE rn = 1
    ), doc AS (
      SELECT coalesce(j->>'account_key', j->>'user_key', dump_account) AS account_key,
             from_json(j->'hosts', '[{"key":"VARCHAR","name":"VARCHAR","hostname":"VARCHAR","logs":[{"key":"VARCHAR","name":"VARCHAR","filename":"VARCHAR","type":"VARCHAR","retention":"BIGINT","object":"VARCHAR","follow":"VARCHAR","created":"BIGINT","port":"INTEGER","token":"VARCHAR"}]}]') AS hosts
      FROM cur
    ), h AS (
      SELECT account_key, unnest(hosts) AS h, unnest(generate_series(0, len(hosts) - 1)) AS host_pos
      FROM doc WHERE len(hosts) > 0
    ), hl AS (
      SELECT account_key, h, host_pos, coalesce(h.logs, []) AS logs,
             len(list_filter(coalesce(h.logs, []), lambda l: l.key IS NOT NULL AND l.name IS NOT NULL
                 AND l.filename IS NOT NULL AND l.type IS NOT NULL AND l.retention IS NOT NULL
                 AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL)) AS kept
      FROM h
    ), lr AS (
      SELECT account_key, h, host_pos, unnest(logs) AS l, unnest(generate_series(0, len(logs) - 1)) AS log_pos
      FROM hl WHERE len(logs) > 0
    )
    SELECT account_key, h.key AS host_key, CAST(host_pos AS INTEGER) AS host_pos, h.name AS host_name,
           h.hostname AS location, l.key AS log_key, CAST(log_pos AS INTEGER) AS log_pos, l.name AS log_name,
           coalesce(nullif(l.filename, ''), l.name) AS filename, l.type AS type, l.retention AS retention,
           coalesce(lower(l.follow) = 'true', false) AS follow, l.created AS created, l.port AS port,
           nullif(l.token, '') AS token
    FROM lr
    WHERE l.key IS NOT NULL AND l.name IS NOT NULL AND l.filename IS NOT NULL AND l.type IS NOT NULL
      AND l.retention IS NOT NULL AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL
    UNION ALL
    SELECT account_key, h.key, CAST(host_pos AS INTEGER), h.name, h.hostname, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, NULL, NULL
    FROM hl WHERE kept = 0
),
lg AS (SELECT *, replace(log_name, '/', '_') AS slug FROM cat WHERE log_pos IS NOT NULL)
SELECT host_key, log_key,
       CASE WHEN token IS NOT NULL
            THEN 'tag' || CAST(row_number() OVER (PARTITION BY account_key, host_key ORDER BY log_pos) - 1 AS VARCHAR) END AS indexed_tag,
       slug AS slug_tag,
       count(*) OVER (PARTITION BY account_key, host_key, slug) > 1 AS slug_collision
FROM lg
