-- The ten busiest files per UTC day.
WITH lines AS (SELECT DISTINCT ON (instance_id, path, seq) * FROM log_lines),
c AS (
  SELECT CAST(ts AS DATE) AS day, instance_id, path, count(*) AS lines
  FROM lines WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY lines DESC, instance_id, path) AS rank FROM c
)
SELECT day, CAST(rank AS INTEGER) AS rank, instance_id, path, lines FROM r WHERE rank <= 10
