-- Instance records with an id from each account's latest parsable saved inventory.
WITH p AS (
  SELECT inventory_id, account_key AS saved_account, saved_at,
         CASE WHEN try(json(body)) IS NULL
              OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL
              ELSE json(body) END AS j
  FROM saved_inventories
),
ok AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY saved_account ORDER BY saved_at DESC, inventory_id DESC) AS rn
                 FROM ok) WHERE rn = 1
),
doc AS (
  SELECT coalesce(j->>'account_key', j->>'user_key', saved_account) AS account_key,
         from_json(j->'instances', '[{"instance_id":"VARCHAR","aws_id":"VARCHAR","name":"VARCHAR","ssh_key_name":"VARCHAR","ip_address":"VARCHAR","username":"VARCHAR","platform":"VARCHAR","filters":["VARCHAR"],"logs":["VARCHAR"],"log_conf":{"host":"VARCHAR","polling_period":"INTEGER"}}]') AS recs
  FROM cur
),
r AS (
  SELECT account_key, CAST(i - 1 AS INTEGER) AS instance_pos, recs[i] AS x,
         coalesce(nullif(recs[i].instance_id, ''), nullif(recs[i].aws_id, '')) AS instance_id
  FROM doc, range(1, len(recs) + 1) t(i) WHERE len(recs) > 0
)
SELECT account_key, instance_pos, instance_id, coalesce(nullif(x.name, ''), instance_id) AS name,
       x.ip_address AS ip_address, x.username AS username, x.ssh_key_name AS ssh_key_name, x.platform AS platform,
       coalesce(x.filters, ['/var/log/']) AS roots, coalesce(x.logs, []::VARCHAR[]) AS logs,
       x.log_conf.host AS conf_host, x.log_conf.polling_period AS polling_period
FROM r WHERE instance_id IS NOT NULL
