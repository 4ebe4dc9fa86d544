-- What the listing reader cleans, per captured listing.
WITH p AS (
  SELECT listing_id, instance_id, body,
         CASE WHEN ends_with(body, chr(10))
              THEN string_split(body, chr(10))[1:len(string_split(body, chr(10))) - 1]
              ELSE string_split(body, chr(10)) END AS pieces
  FROM file_listings
), c AS (
  SELECT *, list_filter(list_transform(pieces, lambda x: replace(x, chr(13), '')), lambda x: x <> '') AS nb FROM p
)
SELECT listing_id, instance_id, CAST(len(pieces) AS INTEGER) AS lines,
       CAST(len(pieces) - len(nb) AS INTEGER) AS blank,
       CAST(len(list_filter(pieces, lambda x: ends_with(x, chr(13)))) AS INTEGER) AS crlf,
       CAST(len(nb) - len(list_distinct(nb)) AS INTEGER) AS repeated,
       body = '' AS empty_body
FROM c
