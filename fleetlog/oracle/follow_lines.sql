-- Distinct landed lines marked severity info.
SELECT DISTINCT instance_id, path, seq, hostname, ts, message, 'info' AS severity FROM log_lines
