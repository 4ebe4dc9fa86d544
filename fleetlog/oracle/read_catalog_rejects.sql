-- Unusable catalog dumps, and logs of usable dumps missing a required field.
WITH d AS (
  SELECT dump_id,
         CASE WHEN try(json(body)) IS NULL
              OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL
              ELSE json(body) END AS j
  FROM catalog_dumps
),
r AS (
  SELECT dump_id, j, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparsable'
                          WHEN j->>'response' IS NOT NULL AND j->>'response' <> 'ok' THEN 'response' END AS reason
  FROM d
),
h AS (
  SELECT dump_id, from_json(j->'hosts', '[{"logs":[{"key":"VARCHAR","name":"VARCHAR","filename":"VARCHAR","type":"VARCHAR","retention":"BIGINT","object":"VARCHAR","follow":"VARCHAR","created":"BIGINT"}]}]') AS hs
  FROM r WHERE reason IS NULL
),
hl AS (SELECT dump_id, CAST(i - 1 AS INTEGER) AS host_pos, hs[i].logs AS logs FROM h, range(1, len(hs) + 1) t(i) WHERE len(hs) > 0),
lg AS (SELECT dump_id, host_pos, CAST(k - 1 AS INTEGER) AS log_pos, logs[k] AS l FROM hl, range(1, len(logs) + 1) t(k) WHERE len(logs) > 0)
SELECT dump_id, NULL::INTEGER AS host_pos, NULL::INTEGER AS log_pos, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT dump_id, host_pos, log_pos, 'missing_field' FROM lg
WHERE l.key IS NULL OR l.name IS NULL OR l.filename IS NULL OR l.type IS NULL OR l.retention IS NULL
   OR l.object IS NULL OR l.follow IS NULL OR l.created IS NULL
