-- Display name, login user and catalog naming of eligible instances.
WITH elig AS (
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
snap AS (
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
)
SELECT s.instance_id,
       CASE WHEN s.tags['Name'] IS NULL THEN s.instance_id || '_' || s.ip_address
            WHEN s.tags['Name'] = '' THEN s.instance_id ELSE s.tags['Name'] END AS name,
       s.tags['user'] AS username, 'linux' AS platform, 'AWS_' || s.instance_id AS catalog_host_name,
       'AWS' AS catalog_location
FROM snap s JOIN elig e ON s.instance_id = e.instance_id WHERE e.eligible
