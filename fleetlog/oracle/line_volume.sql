-- Lines and UTF-8 bytes per machine, file and hour of event time.
WITH lines AS (SELECT DISTINCT ON (instance_id, path, seq) * FROM log_lines)
SELECT instance_id, path, date_trunc('hour', ts) AS bucket_start, count(*) AS lines,
       CAST(coalesce(sum(octet_length(encode(message))), 0) AS BIGINT) AS bytes
FROM lines WHERE ts IS NOT NULL GROUP BY ALL
