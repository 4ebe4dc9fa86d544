-- One probe per (instance, username, attempt): the latest record.
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY instance_id, username, attempt ORDER BY probed_at DESC, probe_id DESC) AS rn
  FROM login_probes
)
SELECT instance_id, username, attempt, coalesce(connected, false) AS connected,
       coalesce(regexp_replace(string_split(stdout, chr(10))[1], '^\s+|\s+$', '', 'g') = 'root', false) AS is_root
FROM p WHERE rn = 1
