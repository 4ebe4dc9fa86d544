-- Key pairs listed per region by parsable snapshots without an error.
WITH s AS (
  SELECT region, CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
  FROM cloud_snapshots
),
good AS (SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL),
k AS (SELECT region, unnest(from_json(j->'key_pairs', '["VARCHAR"]')) AS key_name FROM good)
SELECT DISTINCT region, key_name FROM k WHERE key_name IS NOT NULL
