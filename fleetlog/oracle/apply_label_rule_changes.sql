-- Next label-rule snapshot: per (log, rule name) the rules form a queue in list order; creates append, removes take the front when it is not empty.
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
lc AS (
    -- Labels and label rules of the latest parsable ok dump per (account, kind, log).
    WITH latest AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_key, kind, log_key
                                                   ORDER BY fetched_at DESC, dump_id DESC) AS rn FROM label_dumps)
      WHERE rn = 1
    ),
    p AS (
      SELECT account_key, kind, log_key,
             CASE WHEN try(json(body)) IS NULL
                  OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL
                  ELSE json(body) END AS j
      FROM latest
    ),
    ok AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'response' = 'ok'),
    lab AS (
      SELECT account_key, from_json(j->'tags', '[{"id":"VARCHAR","name":"VARCHAR","color":"VARCHAR","vtype":"VARCHAR","active":"BOOLEAN"}]') AS t
      FROM ok WHERE kind = 'labels'
    ),
    rul AS (
      SELECT account_key, log_key,
             from_json(j->'list', '[{"key":"VARCHAR","tagfilter_key":"VARCHAR","name":"VARCHAR","pattern":"VARCHAR","tags":["VARCHAR"]}]') AS t
      FROM ok WHERE kind = 'rules'
    )
    SELECT account_key, 'label' AS item, NULL::VARCHAR AS log_key, CAST(i - 1 AS INTEGER) AS pos, t[i].id AS id,
           t[i].name AS name, t[i].color AS color, t[i].vtype AS vtype, t[i].active AS active, NULL::VARCHAR AS pattern,
           NULL::VARCHAR[] AS label_ids
    FROM lab, range(1, len(t) + 1) r(i) WHERE len(t) > 0
    UNION ALL
    SELECT account_key, 'rule', log_key, CAST(i - 1 AS INTEGER), coalesce(t[i].key, t[i].tagfilter_key), t[i].name,
           NULL, NULL, NULL, t[i].pattern, t[i].tags
    FROM rul, range(1, len(t) + 1) r(i) WHERE len(t) > 0
),
v AS (
    -- Requested catalog changes with their first rejection reason.
    WITH c AS (SELECT DISTINCT ON (change_id) * FROM catalog_changes),
    r AS (
      SELECT change_id,
        CASE WHEN account_key IS NULL OR account_key = '' THEN 'no_account'
             WHEN entity = 'log' AND op = 'create' AND coalesce(source NOT IN ('token', 'api', 'agent', 'syslog'), true)
               THEN 'bad_source'
             WHEN (entity IN ('log', 'rule') OR (entity = 'host' AND op IN ('update', 'remove'))) AND host_key IS NULL
               THEN 'no_host'
             WHEN entity = 'log' AND op IN ('update', 'remove') AND log_key IS NULL THEN 'no_log'
             WHEN entity = 'host' AND op = 'update' AND coalesce(host_name, '') = '' AND coalesce(location, '') = ''
               THEN 'empty_update' END AS reason
      FROM c
    )
    SELECT change_id, reason IS NULL AS valid, reason FROM r
),
first_log AS (SELECT host_key, log_name, arg_min(log_key, log_pos) AS log_key FROM cat WHERE log_key IS NOT NULL GROUP BY host_key, log_name),
ev AS (
  SELECT f.log_key, c.label_name AS rule_name, c.op, c.pattern, c.label_id, c.seq, c.change_id
  FROM (SELECT DISTINCT * FROM catalog_changes) c JOIN v ON v.change_id = c.change_id
  JOIN first_log f ON f.host_key = c.host_key AND f.log_name = c.log_name
  WHERE v.valid AND c.entity = 'rule'
),
init AS (SELECT log_key, name AS rule_name, pos, pattern, label_ids FROM lc WHERE item = 'rule'),
n0 AS (SELECT log_key, rule_name, count(*) AS n FROM init GROUP BY log_key, rule_name),
lvl AS (
  SELECT e.log_key, e.rule_name, e.op,
         coalesce(n.n, 0) + sum(CASE WHEN e.op = 'create' THEN 1 WHEN e.op = 'remove' THEN -1 ELSE 0 END)
             OVER (PARTITION BY e.log_key, e.rule_name ORDER BY e.seq, e.change_id ROWS UNBOUNDED PRECEDING) AS level
  FROM ev e LEFT JOIN n0 n ON n.log_key = e.log_key AND n.rule_name = e.rule_name
),
popped AS (
  SELECT log_key, rule_name, count(*) FILTER (WHERE op = 'remove') + least(0, min(level)) AS k
  FROM lvl GROUP BY log_key, rule_name
),
items AS (
  SELECT log_key, rule_name, pattern, label_ids, false AS is_new,
         row_number() OVER (PARTITION BY log_key, rule_name ORDER BY pos) - 1 AS idx
  FROM init
  UNION ALL
  SELECT e.log_key, e.rule_name, e.pattern, [e.label_id], true,
         coalesce(n.n, 0) + row_number() OVER (PARTITION BY e.log_key, e.rule_name ORDER BY e.seq, e.change_id) - 1
  FROM ev e LEFT JOIN n0 n ON n.log_key = e.log_key AND n.rule_name = e.rule_name WHERE e.op = 'create'
)
SELECT i.log_key, i.rule_name, i.pattern, i.label_ids, i.is_new
FROM items i LEFT JOIN popped p ON p.log_key = i.log_key AND p.rule_name = i.rule_name
WHERE i.idx >= coalesce(p.k, 0)
