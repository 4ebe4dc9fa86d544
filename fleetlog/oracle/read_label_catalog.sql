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
