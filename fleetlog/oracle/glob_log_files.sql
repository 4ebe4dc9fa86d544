-- Found paths under /var/log/ whose last segment matches the glob *.log.
WITH files AS (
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
)
SELECT instance_id, path FROM files
WHERE starts_with(path, '/var/log/') AND regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '(?s).*\.log')
