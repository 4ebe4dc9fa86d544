-- Refreshed inventory records: running non-Windows instances rebuilt from this run's logins, listings and configs, and saved instances not seen kept as saved.
WITH snap AS (
    -- Current instances: each instance's row in its latest good snapshot.
    WITH s AS (
      SELECT snapshot_id, region, taken_at,
             CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
      FROM cloud_snapshots
    ), good AS (
      SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL
    ), docs AS (
      SELECT snapshot_id, region, taken_at,
             from_json(j->'reservations', '[{"instances":[{"id":"VARCHAR","state":"VARCHAR","platform":"VARCHAR","key_name":"VARCHAR","ip_address":"VARCHAR","tags":[{"Key":"VARCHAR","Value":"VARCHAR"}]}]}]') AS r
      FROM good
    ), res AS (
      SELECT snapshot_id, region, taken_at, unnest(r) AS rr, unnest(generate_series(0, len(r) - 1)) AS rp
      FROM docs WHERE len(r) > 0
    ), inst AS (
      SELECT snapshot_id, region, taken_at, rp, unnest(rr.instances) AS i,
             unnest(generate_series(0, len(rr.instances) - 1)) AS ip
      FROM res WHERE len(rr.instances) > 0
    ), cur AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY i.id ORDER BY taken_at DESC, snapshot_id DESC, rp DESC,
                                                                           ip DESC) AS rn
                     FROM inst WHERE i.id IS NOT NULL) WHERE rn = 1
    )
    SELECT i.id AS instance_id, region, i.state AS state, i.platform AS platform, i.key_name AS key_name,
           i.ip_address AS ip_address,
           map_from_entries(list_transform(
               list_distinct(list_filter(list_transform(coalesce(i.tags, []), lambda t: t.Key), lambda k: k IS NOT NULL)),
               lambda k: {'key': k, 'value': list_filter(i.tags, lambda t: t.Key = k)[-1].Value})) AS tags,
           snapshot_id
    FROM cur
),
probes AS (
    -- One probe per (instance, username, attempt): the latest record.
    WITH p AS (
      SELECT *, row_number() OVER (PARTITION BY instance_id, username, attempt ORDER BY probed_at DESC, probe_id DESC) AS rn
      FROM login_probes
    )
    SELECT instance_id, username, attempt, coalesce(connected, false) AS connected,
           coalesce(regexp_replace(string_split(stdout, chr(10))[1], '^\s+|\s+$', '', 'g') = 'root', false) AS is_root
    FROM p WHERE rn = 1
),
files AS (
    -- Ordered distinct paths per machine from the latest listing per (machine, root).
    WITH latest AS (
      SELECT instance_id, root, body FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id, root ORDER BY listed_at DESC, listing_id DESC) AS rn
        FROM file_listings) WHERE rn = 1
    ), pieces AS (
      SELECT instance_id, root,
             list_filter(list_transform(string_split(body, chr(10)), lambda x: replace(x, chr(13), '')), lambda x: x <> '') AS p
      FROM latest
    ), offs AS (
      SELECT instance_id, p,
             coalesce(sum(len(p)) OVER (PARTITION BY instance_id ORDER BY root
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
      FROM pieces
    ), r AS (
      SELECT instance_id, o, unnest(p) AS path, unnest(generate_series(0, len(p) - 1)) AS idx FROM offs
    )
    SELECT instance_id, path, CAST(min(o + idx) AS INTEGER) AS file_pos FROM r GROUP BY instance_id, path
),
dep AS (
    -- Host key and bindings recovered from each machine's latest deployed config.
    WITH latest AS (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY modified_at DESC, config_id DESC) AS rn
        FROM forwarder_configs) WHERE rn = 1
    ), lines AS (
      SELECT instance_id, file_name, body,
             list_transform(string_split(body, chr(10)), lambda x: replace(x, chr(13), '')) AS ls
      FROM latest
    ), parsed AS (
      SELECT instance_id, file_name,
             list_filter(ls, lambda x: starts_with(x, '#CATALOG_MODEL:')) AS markers,
             list_filter(list_transform(list_filter(ls, lambda x: starts_with(x, '#LOG:')), lambda x: substr(x, 6)),
                         lambda x: try(json(x)) IS NOT NULL AND NOT regexp_matches(x, ',\s*[\]}]')
                              AND starts_with(ltrim(x), '{')) AS b,
             TRY_CAST(nullif(regexp_extract(body, '\$InputFilePollInterval\s+(\d+)', 1), '') AS INTEGER) AS poll_seconds
      FROM lines
    ), keyed AS (
      SELECT instance_id, file_name, poll_seconds, b,
             CASE WHEN len(markers) > 0
                  THEN regexp_replace(regexp_extract(markers[len(markers)], '^[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g')
             END AS host_key
      FROM parsed
    )
    SELECT instance_id, file_name, host_key, poll_seconds, NULL::INTEGER AS binding_pos,
           NULL::VARCHAR AS path, NULL::VARCHAR AS log_key, NULL::VARCHAR AS token
    FROM keyed WHERE len(b) = 0
    UNION ALL
    SELECT instance_id, file_name, host_key, poll_seconds, CAST(i - 1 AS INTEGER),
           json_extract_string(b[i], '$.path'), json_extract_string(b[i], '$.log_key'),
           json_extract_string(b[i], '$.token')
    FROM keyed, range(1, len(b) + 1) t(i) WHERE len(b) > 0
),
p AS (
  SELECT inventory_id, account_key AS saved_account, saved_at,
         CASE WHEN try(json(body)) IS NULL
              OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL
              ELSE json(body) END AS j
  FROM saved_inventories
),
recs AS (
  SELECT inventory_id, saved_at, coalesce(j->>'account_key', j->>'user_key', saved_account) AS account_key,
         from_json(j->'instances', '[{"instance_id":"VARCHAR","aws_id":"VARCHAR","username":"VARCHAR","filters":["VARCHAR"],"logs":["VARCHAR"],"log_conf":{"host":"VARCHAR"}}]') AS r
  FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
rec AS (
  SELECT inventory_id, saved_at, account_key, r[i] AS x,
         coalesce(nullif(r[i].instance_id, ''), nullif(r[i].aws_id, '')) AS instance_id
  FROM recs, range(1, len(r) + 1) t(i) WHERE len(r) > 0
),
saved AS (
  SELECT instance_id, account_key, x.username AS saved_user, coalesce(x.filters, ['/var/log/']) AS roots,
         x.logs AS saved_logs, x.log_conf.host AS conf_host
  FROM (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY saved_at DESC, inventory_id DESC) AS rn
        FROM rec WHERE instance_id IS NOT NULL) WHERE rn = 1
),
live AS (SELECT instance_id, tags['user'] AS tag_user FROM snap WHERE state = 'running' AND platform IS DISTINCT FROM 'windows'),
cand AS (SELECT instance_id, CASE WHEN nullif(tag_user, '') IS NOT NULL THEN [tag_user] ELSE ['ubuntu', 'ec2-user', 'admin'] END AS c FROM live),
ce AS (SELECT instance_id, unnest(c) AS username, unnest(range(len(c))) AS pos FROM cand),
login AS (
  SELECT ce.instance_id, arg_min(ce.username, ce.pos) AS username FROM ce
  WHERE EXISTS (SELECT 1 FROM probes q WHERE q.instance_id = ce.instance_id AND q.username = ce.username
                AND q.connected AND q.is_root)
  GROUP BY ce.instance_id
),
found AS (
  SELECT f.instance_id, list(f.path ORDER BY f.file_pos) AS paths
  FROM files f JOIN login g ON g.instance_id = f.instance_id
  LEFT JOIN saved s ON s.instance_id = f.instance_id
  WHERE regexp_full_match(f.path, '.*log')
    AND len(list_filter(coalesce(s.roots, ['/var/log/']), lambda x: starts_with(f.path, x))) > 0
  GROUP BY f.instance_id
),
cfg AS (SELECT DISTINCT instance_id, host_key FROM dep)
SELECT l.instance_id, s.account_key, coalesce(g.username, s.saved_user, l.tag_user) AS username,
       CASE WHEN g.username IS NOT NULL THEN coalesce(fd.paths, []::VARCHAR[])
            ELSE coalesce(s.saved_logs, []::VARCHAR[]) END AS logs,
       CASE WHEN g.username IS NOT NULL THEN c.host_key ELSE s.conf_host END AS host_key, true AS refreshed
FROM live l LEFT JOIN login g ON g.instance_id = l.instance_id LEFT JOIN saved s ON s.instance_id = l.instance_id
LEFT JOIN found fd ON fd.instance_id = l.instance_id LEFT JOIN cfg c ON c.instance_id = l.instance_id
UNION ALL
SELECT s.instance_id, s.account_key, s.saved_user, coalesce(s.saved_logs, []::VARCHAR[]), s.conf_host, false
FROM saved s WHERE s.instance_id NOT IN (SELECT instance_id FROM live)
