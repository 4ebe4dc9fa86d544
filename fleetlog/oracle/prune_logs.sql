-- Bindings of deployed configs, kept when the path is still listed, else stale.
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
)
SELECT d.instance_id, d.binding_pos, d.path, d.log_key,
       CASE WHEN EXISTS (SELECT 1 FROM files f WHERE f.instance_id = d.instance_id AND f.path = d.path)
            THEN 'kept' ELSE 'stale' END AS status
FROM dep d WHERE d.path IS NOT NULL
