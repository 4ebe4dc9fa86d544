-- Found paths the machine's log regex matches as a whole.
WITH l AS (
  SELECT config_file, unnest(string_split(body, chr(10))) AS line,
         unnest(generate_series(1, len(string_split(body, chr(10))))) AS ln
  FROM ssh_configs
), p AS (
  SELECT config_file, ln, lower(regexp_extract(line, '^\s*(\S+)', 1)) AS k,
         regexp_replace(regexp_extract(line, '^\s*\S+(.*)$', 1), '^\s+|\s+$', '', 'g') AS v
  FROM l
), s AS (
  SELECT *, sum(CASE WHEN k = 'host' THEN 1 ELSE 0 END) OVER (PARTITION BY config_file ORDER BY ln) - 1 AS stanza_pos
  FROM p
), st AS (
  SELECT config_file, stanza_pos,
         list_filter(string_split_regex(arg_min(v, ln) FILTER (WHERE k = 'host'), '\s+'), lambda x: x <> '') AS aliases,
         arg_min(v, ln) FILTER (WHERE k = 'hostname') AS hostname,
         arg_min(v, ln) FILTER (WHERE k = 'logfilter') AS log_filter
  FROM s WHERE stanza_pos >= 0 GROUP BY config_file, stanza_pos
), machines AS (
  SELECT DISTINCT first.instance_id AS instance_id, first.log_filter AS log_filter FROM (
    SELECT arg_min({'instance_id': aliases[1], 'log_filter': coalesce(log_filter, '/var/log/.*log')}, (config_file, stanza_pos)) AS first
    FROM st WHERE coalesce(aliases[1], '') <> '*' AND aliases[1] IS NOT NULL GROUP BY coalesce(hostname, aliases[1]))
), latest_listing AS (
  SELECT instance_id, root, body FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id, root ORDER BY listed_at DESC, listing_id DESC) AS rn
    FROM file_listings) WHERE rn = 1
), pieces AS (
  SELECT instance_id, root,
         list_filter(list_transform(string_split(body, chr(10)), lambda x: replace(x, chr(13), '')), lambda x: x <> '') AS p
  FROM latest_listing
), offs AS (
  SELECT instance_id, p,
         coalesce(sum(len(p)) OVER (PARTITION BY instance_id ORDER BY root
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM pieces
), fr AS (
  SELECT instance_id, o, unnest(p) AS path, unnest(generate_series(0, len(p) - 1)) AS idx FROM offs
), files AS (
  SELECT instance_id, path, min(o + idx) AS file_pos FROM fr GROUP BY instance_id, path
), matched AS (
  SELECT DISTINCT f.instance_id, f.path, f.file_pos FROM files f JOIN machines m USING (instance_id)
  WHERE regexp_full_match(f.path, m.log_filter)
), latest_config AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY modified_at DESC, config_id DESC) AS rn
    FROM forwarder_configs) WHERE rn = 1
), configs AS (
  SELECT instance_id,
         CASE WHEN len(mk) > 0
              THEN regexp_replace(regexp_extract(mk[len(mk)], '^[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g') END AS host_key
  FROM (SELECT instance_id, list_filter(list_transform(string_split(body, chr(10)), lambda x: replace(x, chr(13), '')),
                                        lambda x: starts_with(x, '#CATALOG_MODEL:')) AS mk FROM latest_config)
), d AS (
  SELECT dump_id, account_key AS dump_account, fetched_at,
         CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
  FROM catalog_dumps
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dump_account ORDER BY fetched_at DESC, dump_id DESC) AS rn
                 FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
                   AND (j->>'response' IS NULL OR j->>'response' = 'ok')) WHERE rn = 1
), h AS (
  SELECT unnest(from_json(j->'hosts', '[{"key":"VARCHAR","logs":[{"key":"VARCHAR","name":"VARCHAR","filename":"VARCHAR","type":"VARCHAR","retention":"BIGINT","object":"VARCHAR","follow":"VARCHAR","created":"BIGINT"}]}]')) AS h
  FROM cur
), hosts AS (
  SELECT DISTINCT h.key AS host_key FROM h WHERE h.key IS NOT NULL
), logs AS (
  SELECT DISTINCT host_key, coalesce(nullif(l.filename, ''), l.name) AS filename FROM (
    SELECT h.key AS host_key, unnest(coalesce(h.logs, [])) AS l FROM h)
  WHERE l.key IS NOT NULL AND l.name IS NOT NULL AND l.filename IS NOT NULL AND l.type IS NOT NULL
    AND l.retention IS NOT NULL AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL
), plan AS (
  SELECT m.instance_id, c.instance_id IS NOT NULL AS has_config, c.host_key,
         c.host_key IN (SELECT host_key FROM hosts) AS host_exists,
         (SELECT count(*) FROM matched x WHERE x.instance_id = m.instance_id) AS paths
  FROM machines m LEFT JOIN configs c USING (instance_id)
), actions AS (
  SELECT *, CASE WHEN NOT has_config AND paths = 0 THEN 'skip'
                 WHEN NOT has_config THEN 'create'
                 WHEN host_key IS NULL THEN 'recreate'
                 WHEN NOT coalesce(host_exists, false) THEN 'recreate'
                 ELSE 'extend' END AS action
  FROM plan
), paths AS (
  SELECT a.instance_id, a.action, a.host_key, x.path,
         CASE WHEN a.action = 'extend' AND EXISTS (SELECT 1 FROM logs g WHERE g.host_key = a.host_key
                                                                          AND g.filename = x.path)
              THEN 'keep' ELSE 'add' END AS path_action
  FROM actions a JOIN matched x USING (instance_id)
)
SELECT instance_id, path, CAST(file_pos AS INTEGER) AS file_pos FROM matched
