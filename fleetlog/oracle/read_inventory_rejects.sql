-- Unparsable saved inventories, and records of the latest inventories without an id.
WITH p AS (
  SELECT inventory_id, account_key AS saved_account, saved_at,
         CASE WHEN try(json(body)) IS NULL
              OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL
              ELSE json(body) END AS j
  FROM saved_inventories
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY saved_account ORDER BY saved_at DESC, inventory_id DESC) AS rn
                 FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT') WHERE rn = 1
),
recs AS (
  SELECT inventory_id, from_json(j->'instances', '[{"instance_id":"VARCHAR","aws_id":"VARCHAR"}]') AS r FROM cur
)
SELECT inventory_id, NULL::INTEGER AS instance_pos, 'unparsable' AS reason FROM p
WHERE j IS NULL OR json_type(j) <> 'OBJECT'
UNION ALL
SELECT inventory_id, CAST(i - 1 AS INTEGER), 'no_id' FROM recs, range(1, len(r) + 1) t(i)
WHERE len(r) > 0 AND coalesce(nullif(r[i].instance_id, ''), nullif(r[i].aws_id, '')) IS NULL
