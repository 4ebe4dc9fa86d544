-- Hourly share of error-level lines per service.
WITH lines AS (SELECT DISTINCT ON (instance_id, path, seq) * FROM log_lines),
d AS (
  SELECT regexp_extract(message, 'svc=([A-Za-z0-9_-]+)', 1) AS service, date_trunc('hour', ts) AS bucket_start,
         regexp_matches(message, 'level=') AND lower(regexp_extract(message, 'level=(\S*)', 1)) = 'error' AS err
  FROM lines WHERE ts IS NOT NULL
)
SELECT service, bucket_start, count(*) AS lines, count(*) FILTER (WHERE err) AS errors,
       CAST(count(*) FILTER (WHERE err) AS DOUBLE) / count(*) AS error_rate
FROM d WHERE service <> '' GROUP BY ALL
