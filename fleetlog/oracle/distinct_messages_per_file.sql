-- Lines and distinct non-null messages per machine file (exact counts).
WITH lines AS (SELECT DISTINCT instance_id, path, seq, message FROM log_lines)
SELECT instance_id, path, count(*) AS lines, count(DISTINCT message) AS distinct_messages
FROM lines GROUP BY instance_id, path
