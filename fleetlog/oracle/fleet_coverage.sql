-- Instances per account and region: eligible, configured, bound and forwarding.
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
    SELECT i.id AS instance_id, cur.region, i.state AS state, i.platform AS platform, i.key_name AS key_name,
           i.ip_address AS ip_address,
           map_from_entries(list_transform(
               list_distinct(list_filter(list_transform(coalesce(i.tags, []), lambda t: t.Key), lambda k: k IS NOT NULL)),
               lambda k: {'key': k, 'value': list_filter(i.tags, lambda t: t.Key = k)[-1].Value})) AS tags,
           snapshot_id
    FROM cur
),
inv AS (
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
),
elig AS (
    -- Eligibility of current instances: running, Linux, and a resolvable key file.
    WITH s AS (
      SELECT snapshot_id, region, taken_at,
             CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
      FROM cloud_snapshots
    ), good AS (
      SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL
    ), docs AS (
      SELECT snapshot_id, region, taken_at,
             from_json(j->'reservations', '[{"instances":[{"id":"VARCHAR","state":"VARCHAR","platform":"VARCHAR","key_name":"VARCHAR"}]}]') AS r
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
    ), kp AS (
      SELECT DISTINCT region, unnest(from_json(j->'key_pairs', '["VARCHAR"]')) AS key_name FROM good
    ), dirs AS (
      SELECT * FROM (VALUES (0, '~/.ssh/'), (1, '/opt/keys'), (2, '/srv/admin/keys/')) t(dir_pos, dir)
    ), resolved AS (
      SELECT kp.region, kp.key_name, arg_max(kf.path, dirs.dir_pos) AS key_path
      FROM kp CROSS JOIN dirs
      JOIN key_files kf ON kf.path = dirs.dir || CASE WHEN ends_with(dirs.dir, '/') THEN '' ELSE '/' END
                                     || kp.key_name || '.pem'
      GROUP BY kp.region, kp.key_name
    ), j AS (
      SELECT cur.i.id AS instance_id, cur.region, i.state AS state, i.platform AS platform, i.key_name AS key_name,
             r.key_path
      FROM cur LEFT JOIN resolved r ON r.region = cur.region AND r.key_name = cur.i.key_name
    )
    SELECT instance_id, region, reason IS NULL AS eligible, reason, key_path FROM (
    SELECT instance_id, region,
           CASE WHEN state IS DISTINCT FROM 'running' THEN 'not_running'
                WHEN platform = 'windows' THEN 'windows'
                WHEN key_name IS NULL OR key_path IS NULL THEN 'no_key'
                WHEN platform IS NOT NULL THEN 'other_platform' END AS reason,
           key_path
    FROM j
    )
),
bind AS (
    -- Each latest deployed config bound to its catalog host, or why not.
    WITH dep AS (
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
    cat AS (
        -- Current catalog: latest usable dump per account flattened to host and log rows.
        WITH d AS (
          SELECT dump_id, account_key AS dump_account, fetched_at,
                 CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
          FROM catalog_dumps
        ), ok AS (
          SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
                            AND (j->>'response' IS NULL OR j->>'response' = 'ok')
        ), cur AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dump_account ORDER BY fetched_at DESC, dump_id DESC) AS rn
                         FROM ok) WHERE rn = 1
        ), doc AS (
          SELECT coalesce(j->>'account_key', j->>'user_key', dump_account) AS account_key,
                 from_json(j->'hosts', '[{"key":"VARCHAR","name":"VARCHAR","hostname":"VARCHAR","logs":[{"key":"VARCHAR","name":"VARCHAR","filename":"VARCHAR","type":"VARCHAR","retention":"BIGINT","object":"VARCHAR","follow":"VARCHAR","created":"BIGINT","port":"INTEGER","token":"VARCHAR"}]}]') AS hosts
          FROM cur
        ), h AS (
          SELECT account_key, unnest(hosts) AS h, unnest(generate_series(0, len(hosts) - 1)) AS host_pos
          FROM doc WHERE len(hosts) > 0
        ), hl AS (
          SELECT account_key, h, host_pos, coalesce(h.logs, []) AS logs,
                 len(list_filter(coalesce(h.logs, []), lambda l: l.key IS NOT NULL AND l.name IS NOT NULL
                     AND l.filename IS NOT NULL AND l.type IS NOT NULL AND l.retention IS NOT NULL
                     AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL)) AS kept
          FROM h
        ), lr AS (
          SELECT account_key, h, host_pos, unnest(logs) AS l, unnest(generate_series(0, len(logs) - 1)) AS log_pos
          FROM hl WHERE len(logs) > 0
        )
        SELECT account_key, h.key AS host_key, CAST(host_pos AS INTEGER) AS host_pos, h.name AS host_name,
               h.hostname AS location, l.key AS log_key, CAST(log_pos AS INTEGER) AS log_pos, l.name AS log_name,
               coalesce(nullif(l.filename, ''), l.name) AS filename, l.type AS type, l.retention AS retention,
               coalesce(lower(l.follow) = 'true', false) AS follow, l.created AS created, l.port AS port,
               nullif(l.token, '') AS token
        FROM lr
        WHERE l.key IS NOT NULL AND l.name IS NOT NULL AND l.filename IS NOT NULL AND l.type IS NOT NULL
          AND l.retention IS NOT NULL AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL
        UNION ALL
        SELECT account_key, h.key, CAST(host_pos AS INTEGER), h.name, h.hostname, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
               NULL, NULL, NULL
        FROM hl WHERE kept = 0
    ),
    c AS (SELECT DISTINCT instance_id, host_key FROM dep),
    h AS (
      SELECT host_key, account_key, host_name FROM (
        SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY account_key, host_pos) AS rn
        FROM (SELECT DISTINCT account_key, host_key, host_pos, host_name FROM cat WHERE host_key IS NOT NULL))
      WHERE rn = 1
    )
    SELECT c.instance_id, c.host_key,
           CASE WHEN c.host_key IS NULL THEN 'no_key' WHEN h.host_key IS NULL THEN 'orphan' ELSE 'bound' END AS status,
           h.account_key, h.host_name
    FROM c LEFT JOIN h ON c.host_key = h.host_key
),
rl AS (
    -- Each distinct line with every route of its (machine, file).
    WITH dep AS (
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
    cat AS (
        -- Current catalog: latest usable dump per account flattened to host and log rows.
        WITH d AS (
          SELECT dump_id, account_key AS dump_account, fetched_at,
                 CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
          FROM catalog_dumps
        ), ok AS (
          SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
                            AND (j->>'response' IS NULL OR j->>'response' = 'ok')
        ), cur AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dump_account ORDER BY fetched_at DESC, dump_id DESC) AS rn
                         FROM ok) WHERE rn = 1
        ), doc AS (
          SELECT coalesce(j->>'account_key', j->>'user_key', dump_account) AS account_key,
                 from_json(j->'hosts', '[{"key":"VARCHAR","name":"VARCHAR","hostname":"VARCHAR","logs":[{"key":"VARCHAR","name":"VARCHAR","filename":"VARCHAR","type":"VARCHAR","retention":"BIGINT","object":"VARCHAR","follow":"VARCHAR","created":"BIGINT","port":"INTEGER","token":"VARCHAR"}]}]') AS hosts
          FROM cur
        ), h AS (
          SELECT account_key, unnest(hosts) AS h, unnest(generate_series(0, len(hosts) - 1)) AS host_pos
          FROM doc WHERE len(hosts) > 0
        ), hl AS (
          SELECT account_key, h, host_pos, coalesce(h.logs, []) AS logs,
                 len(list_filter(coalesce(h.logs, []), lambda l: l.key IS NOT NULL AND l.name IS NOT NULL
                     AND l.filename IS NOT NULL AND l.type IS NOT NULL AND l.retention IS NOT NULL
                     AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL)) AS kept
          FROM h
        ), lr AS (
          SELECT account_key, h, host_pos, unnest(logs) AS l, unnest(generate_series(0, len(logs) - 1)) AS log_pos
          FROM hl WHERE len(logs) > 0
        )
        SELECT account_key, h.key AS host_key, CAST(host_pos AS INTEGER) AS host_pos, h.name AS host_name,
               h.hostname AS location, l.key AS log_key, CAST(log_pos AS INTEGER) AS log_pos, l.name AS log_name,
               coalesce(nullif(l.filename, ''), l.name) AS filename, l.type AS type, l.retention AS retention,
               coalesce(lower(l.follow) = 'true', false) AS follow, l.created AS created, l.port AS port,
               nullif(l.token, '') AS token
        FROM lr
        WHERE l.key IS NOT NULL AND l.name IS NOT NULL AND l.filename IS NOT NULL AND l.type IS NOT NULL
          AND l.retention IS NOT NULL AND l.object IS NOT NULL AND l.follow IS NOT NULL AND l.created IS NOT NULL
        UNION ALL
        SELECT account_key, h.key, CAST(host_pos AS INTEGER), h.name, h.hostname, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
               NULL, NULL, NULL
        FROM hl WHERE kept = 0
    ),
    routes AS (
      SELECT d.instance_id, d.path, d.log_key, d.token FROM dep d
      WHERE d.path IS NOT NULL AND d.token IS NOT NULL
        AND EXISTS (SELECT 1 FROM cat c WHERE c.log_key IS NOT NULL AND c.host_key = d.host_key AND c.log_key = d.log_key)
    ),
    lines AS (SELECT DISTINCT instance_id, path, seq, hostname, ts, message FROM log_lines)
    SELECT l.instance_id, l.path, l.seq, r.log_key, r.token
    FROM lines l JOIN routes r ON l.instance_id = r.instance_id AND l.path = r.path
),
acc AS (SELECT instance_id, min(account_key) AS account_key FROM inv GROUP BY instance_id)
SELECT a.account_key, s.region, count(DISTINCT s.instance_id) AS instances,
       count(DISTINCT s.instance_id) FILTER (WHERE e.eligible) AS eligible,
       count(DISTINCT s.instance_id) FILTER (WHERE b.instance_id IS NOT NULL) AS configured,
       count(DISTINCT s.instance_id) FILTER (WHERE b.status = 'bound') AS bound,
       count(DISTINCT s.instance_id) FILTER (WHERE s.instance_id IN (SELECT instance_id FROM rl)) AS forwarding
FROM snap s
LEFT JOIN acc a ON a.instance_id = s.instance_id
LEFT JOIN elig e ON e.instance_id = s.instance_id
LEFT JOIN bind b ON b.instance_id = s.instance_id
GROUP BY a.account_key, s.region
