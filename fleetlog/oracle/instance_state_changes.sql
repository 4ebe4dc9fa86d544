-- State changes between consecutive sightings of an instance.
WITH s AS (
  SELECT snapshot_id, taken_at,
         CASE WHEN try(json(body)) IS NULL OR regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[\]}]') THEN NULL ELSE json(body) END AS j
  FROM cloud_snapshots
), good AS (
  SELECT * FROM s WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'error' IS NULL
), res AS (
  SELECT snapshot_id, taken_at,
         unnest(from_json(j->'reservations', '[{"instances":[{"id":"VARCHAR","state":"VARCHAR"}]}]')) AS rr,
         unnest(generate_series(0, len(from_json(j->'reservations', '["JSON"]')) - 1)) AS rp
  FROM good WHERE len(from_json(j->'reservations', '["JSON"]')) > 0
), inst AS (
  SELECT snapshot_id, taken_at, rp, unnest(rr.instances) AS i, unnest(generate_series(0, len(rr.instances) - 1)) AS ip
  FROM res WHERE len(rr.instances) > 0
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY i.id, snapshot_id ORDER BY rp DESC, ip DESC) AS rn
                 FROM inst WHERE i.id IS NOT NULL) WHERE rn = 1
), seqd AS (
  SELECT i.id AS instance_id, taken_at, i.state AS state,
         lag(i.state) OVER (PARTITION BY i.id ORDER BY taken_at, snapshot_id) AS from_state,
         lag(snapshot_id) OVER (PARTITION BY i.id ORDER BY taken_at, snapshot_id) AS prev
  FROM one
)
SELECT instance_id, taken_at AS at, from_state, state AS to_state FROM seqd
WHERE prev IS NOT NULL AND from_state IS DISTINCT FROM state
