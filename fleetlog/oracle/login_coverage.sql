-- Running Linux instances per region: probed, and with a usable user with and without root.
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
inst AS (SELECT instance_id, region, nullif(tags['user'], '') AS tag_user FROM snap WHERE state = 'running' AND platform IS NULL),
cand AS (SELECT instance_id, CASE WHEN tag_user IS NOT NULL THEN [tag_user] ELSE ['ubuntu', 'ec2-user', 'admin'] END AS c FROM inst),
ce AS (SELECT instance_id, unnest(c) AS username, unnest(range(len(c))) AS pos FROM cand),
win AS (
  SELECT ce.instance_id, ce.username, ce.pos FROM ce
  WHERE EXISTS (SELECT 1 FROM probes p WHERE p.instance_id = ce.instance_id AND p.username = ce.username
                AND p.connected AND p.is_root)
),
pick AS (
  SELECT i.instance_id, i.region, w.username, EXISTS (SELECT 1 FROM probes p WHERE p.instance_id = i.instance_id) AS probed
  FROM inst i LEFT JOIN (SELECT instance_id, arg_min(username, pos) AS username FROM win GROUP BY instance_id) w
       ON w.instance_id = i.instance_id
),
win_any AS (
  SELECT ce.instance_id, ce.username, ce.pos FROM ce
  WHERE EXISTS (SELECT 1 FROM probes p WHERE p.instance_id = ce.instance_id AND p.username = ce.username
                AND p.connected)
),
pick_any AS (
  SELECT i.instance_id, i.region, w.username, EXISTS (SELECT 1 FROM probes p WHERE p.instance_id = i.instance_id) AS probed
  FROM inst i LEFT JOIN (SELECT instance_id, arg_min(username, pos) AS username FROM win_any GROUP BY instance_id) w
       ON w.instance_id = i.instance_id
)
SELECT p.region, count(*) AS instances, count(*) FILTER (WHERE p.probed) AS probed,
       count(p.username) AS with_sudo_user, count(a.username) AS with_any_user
FROM pick p JOIN pick_any a ON a.instance_id = p.instance_id GROUP BY p.region
