-- Lines more than an hour late, per machine and hour of event time.
WITH lines AS (SELECT DISTINCT ON (instance_id, path, seq) * FROM log_lines),
lag AS (
  SELECT instance_id, date_trunc('hour', ts) AS bucket_start,
         epoch_us(landed_at) - epoch_us(ts) AS lag_us
  FROM lines WHERE ts IS NOT NULL
)
SELECT instance_id, bucket_start, count(*) AS late, CAST(max(lag_us // 1000000) AS BIGINT) AS max_lag_seconds
FROM lag WHERE lag_us > CAST(3600000000 AS BIGINT) GROUP BY instance_id, bucket_start
