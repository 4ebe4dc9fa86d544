-- Each latest deployed config bound to its catalog host, or why not.
WITH dep AS (
    -- Host key and bindings recovered from each machine's latest deployed config.
    WITH latest AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY modified_at DESC, config_id DESC) AS rn
        FROM forwarder_configs) WHERE rn = 1
    ), lines AS (
      SELECT instance_id, file_name, body,
             list_transform(string_split(body, chr(10)), lambda x: replace(x, chr(13), '')) AS ls
      FROM latest
    ), parsed AS (
      SELECT instance_id, file_name,
             list_filter(ls, lambda x: starts_with(x, '#CATALOG_MODEL:')) AS markers,
             list_filter(list_transform(list_filter(ls, lambda x: starts_with(x, '#LOG:')), lambda x: substr(x, 6)),
                         lambda x: try(json(x)) IS NOT NULL AND NOT regexp_matches(x, ',\s*[\]}]')
                              AND starts_with(ltrim(x), '{')) AS b,
             TRY_CAST(nullif(regexp_extract(body, '\$InputFilePollInterval\s+(\d+)', 1), '') AS INTEGER) AS poll_seconds
      FROM lines
    ), keyed AS (
      SELECT instance_id, file_name, poll_seconds, b,
             CASE WHEN len(markers) > 0
                  THEN regexp_replace(regexp_extract(markers[len(markers)], '^[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g')
             END AS host_key
      FROM parsed
    )
    SELECT instance_id, file_name, host_key, poll_seconds, NULL::INTEGER AS binding_pos,
           NULL::VARCHAR AS path, NULL::VARCHAR AS log_key, NULL::VARCHAR AS token
    FROM keyed WHERE len(b) = 0
    UNION ALL
    SELECT instance_id, file_name, host_key, poll_seconds, CAST(i - 1 AS INTEGER),
           json_extract_string(b[i], '$.path'), json_extract_string(b[i], '$.log_key'),
           json_extract_string(b[i], '$.token')
    FROM keyed, range(1, len(b) + 1) t(i) WHERE len(b) > 0
),
cat AS (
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
c AS (SELECT DISTINCT instance_id, host_key FROM dep),
h AS (
  SELECT host_key, account_key, host_name FROM (
    SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY account_key, host_pos) AS rn
    FROM (SELECT DISTINCT account_key, host_key, host_pos, host_name FROM cat WHERE host_key IS NOT NULL))
  WHERE rn = 1
)
SELECT c.instance_id, c.host_key,
       CASE WHEN c.host_key IS NULL THEN 'no_key' WHEN h.host_key IS NULL THEN 'orphan' ELSE 'bound' END AS status,
       h.account_key, h.host_name
FROM c LEFT JOIN h ON c.host_key = h.host_key
