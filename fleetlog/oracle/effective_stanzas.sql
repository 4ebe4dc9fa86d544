-- Per address, the first stanza in file order decides instance id and log regex.
WITH stz AS (
    -- SSH config stanzas: keyword lines grouped under the preceding Host line.
    WITH l AS (
      SELECT config_file, unnest(string_split(body, chr(10))) AS line,
             unnest(generate_series(1, len(string_split(body, chr(10))))) AS ln
      FROM ssh_configs
    ), p AS (
      SELECT config_file, ln, lower(regexp_extract(line, '^\s*(\S+)', 1)) AS k,
             regexp_replace(regexp_extract(line, '^\s*\S+(.*)$', 1), '^\s+|\s+$', '', 'g') AS v
      FROM l
    ), s AS (
      SELECT *, sum(CASE WHEN k = 'host' THEN 1 ELSE 0 END) OVER (PARTITION BY config_file ORDER BY ln) - 1 AS stanza_pos
      FROM p
    ), st AS (
      SELECT config_file, CAST(stanza_pos AS INTEGER) AS stanza_pos,
             list_filter(string_split_regex(arg_min(v, ln) FILTER (WHERE k = 'host'), '\s+'), lambda x: x <> '') AS aliases,
             arg_min(v, ln) FILTER (WHERE k = 'hostname') AS hostname,
             arg_min(v, ln) FILTER (WHERE k = 'user') AS "user",
             arg_min(v, ln) FILTER (WHERE k = 'identityfile') AS identity_file,
             arg_min(v, ln) FILTER (WHERE k = 'logfilter') AS log_filter
      FROM s WHERE stanza_pos >= 0 GROUP BY config_file, stanza_pos
    )
    SELECT * FROM st WHERE coalesce(aliases[1], '') <> '*'
),
s AS (SELECT config_file, stanza_pos, coalesce(hostname, aliases[1]) AS address, aliases[1] AS instance_id,
                coalesce(log_filter, '/var/log/.*log') AS log_filter, "user", identity_file FROM stz),
r AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY config_file, stanza_pos) AS rn,
                count(*) OVER (PARTITION BY address) AS stanzas FROM s)
SELECT address, instance_id, log_filter, "user", identity_file, stanzas FROM r WHERE rn = 1
