-- Key names used by running instances per region: listed, resolved and the key path.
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
kp AS (
    -- Key pairs listed per region by parsable snapshots without an error.
    WITH s AS (
      SELECT region, CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
      FROM cloud_snapshots
    ),
    good AS (SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL),
    k AS (SELECT region, unnest(from_json(j->'key_pairs', '["VARCHAR"]')) AS key_name FROM good)
    SELECT DISTINCT region, key_name FROM k WHERE key_name IS NOT NULL
),
res AS (
    -- Key file of each region's key pairs: the last key directory holding <name>.pem.
    WITH kp AS (
        -- Key pairs listed per region by parsable snapshots without an error.
        WITH s AS (
          SELECT region, CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
          FROM cloud_snapshots
        ),
        good AS (SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL),
        k AS (SELECT region, unnest(from_json(j->'key_pairs', '["VARCHAR"]')) AS key_name FROM good)
        SELECT DISTINCT region, key_name FROM k WHERE key_name IS NOT NULL
    ),
    dirs AS (SELECT * FROM (VALUES (0, '~/.ssh/'), (1, '/opt/keys'), (2, '/srv/admin/keys/')) t(dir_pos, dir)),
    cand AS (
      SELECT region, key_name, dir_pos,
             dir || CASE WHEN ends_with(dir, '/') THEN '' ELSE '/' END || key_name || '.pem' AS key_path
      FROM kp, dirs
    )
    SELECT region, key_name, arg_max(key_path, dir_pos) AS key_path
    FROM cand WHERE key_path IN (SELECT path FROM key_files) GROUP BY region, key_name
),
used AS (SELECT region, key_name, count(DISTINCT instance_id) AS instances FROM snap
          WHERE state = 'running' AND key_name IS NOT NULL GROUP BY region, key_name)
SELECT u.region, u.key_name, u.instances, k.key_name IS NOT NULL AS listed, r.key_path IS NOT NULL AS resolved,
       r.key_path
FROM used u
LEFT JOIN kp k ON k.region = u.region AND k.key_name = u.key_name
LEFT JOIN res r ON r.region = u.region AND r.key_name = u.key_name
