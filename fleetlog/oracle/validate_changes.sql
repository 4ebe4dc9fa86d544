-- Requested catalog changes with their first rejection reason.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM catalog_changes),
r AS (
  SELECT change_id,
    CASE WHEN account_key IS NULL OR account_key = '' THEN 'no_account'
         WHEN entity = 'log' AND op = 'create' AND coalesce(source NOT IN ('token', 'api', 'agent', 'syslog'), true)
           THEN 'bad_source'
         WHEN (entity IN ('log', 'rule') OR (entity = 'host' AND op IN ('update', 'remove'))) AND host_key IS NULL
           THEN 'no_host'
         WHEN entity = 'log' AND op IN ('update', 'remove') AND log_key IS NULL THEN 'no_log'
         WHEN entity = 'host' AND op = 'update' AND coalesce(host_name, '') = '' AND coalesce(location, '') = ''
           THEN 'empty_update' END AS reason
  FROM c
)
SELECT change_id, reason IS NULL AS valid, reason FROM r
