-- Next label snapshot: get-or-create labels by name (a create finds a label of that name existing at its turn) and remove by id.
WITH lc AS (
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
ev AS (SELECT DISTINCT c.* FROM catalog_changes c JOIN v ON v.change_id = c.change_id WHERE v.valid AND c.entity = 'label'),
lab AS (SELECT account_key, id AS label_id, pos, name, color, vtype FROM lc WHERE item = 'label'),
rem AS (SELECT account_key, label_id, min({'s': seq, 'c': change_id}) AS r FROM ev WHERE op = 'remove' GROUP BY account_key, label_id),
l2 AS (SELECT lab.*, rem.r FROM lab LEFT JOIN rem ON rem.account_key = lab.account_key AND rem.label_id = lab.label_id),
life AS (
  SELECT account_key, name, CASE WHEN count(*) FILTER (WHERE r IS NULL) > 0 THEN NULL ELSE max(r) END AS ends
  FROM l2 GROUP BY account_key, name
),
fresh AS (
  SELECT e.account_key, e.label_name AS name, e.color, e.seq, e.change_id FROM ev e
  LEFT JOIN life l ON l.account_key = e.account_key AND l.name = e.label_name
  WHERE e.op = 'create' AND NOT coalesce(l.name IS NOT NULL AND (l.ends IS NULL OR l.ends > {'s': e.seq, 'c': e.change_id}), false)
),
firsts AS (SELECT account_key, name, arg_min(color, {'s': seq, 'c': change_id}) AS color FROM fresh GROUP BY account_key, name)
SELECT account_key, name, color, vtype, false AS is_new FROM l2 WHERE r IS NULL
UNION ALL
SELECT account_key, name, color, 'bar', true FROM firsts
