-- Host keys named by the latest deployed configs of two or more machines.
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
c AS (SELECT DISTINCT instance_id, host_key FROM dep WHERE host_key IS NOT NULL)
SELECT host_key, count(*) AS instances, list_sort(list(instance_id)) AS instance_ids
FROM c GROUP BY host_key HAVING count(*) >= 2
