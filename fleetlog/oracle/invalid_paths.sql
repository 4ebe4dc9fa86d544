-- Found paths unsafe to render into a forwarder config.
WITH latest AS (
  SELECT instance_id, root, body FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id, root ORDER BY listed_at DESC, listing_id DESC) AS rn
    FROM file_listings) WHERE rn = 1
), f AS (
  SELECT DISTINCT instance_id, unnest(list_filter(list_transform(string_split(body, chr(10)),
                                                                 lambda x: replace(x, chr(13), '')),
                                                  lambda x: x <> '')) AS path
  FROM latest
), r AS (
  SELECT instance_id, path,
         CASE WHEN regexp_matches(path, '[\x00-\x1f\x7f]') THEN 'control'
              WHEN regexp_matches(path, '\s') THEN 'space'
              WHEN length(path) > 255 THEN 'too_long' END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
