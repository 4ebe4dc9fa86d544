-- The five most frequent digit-masked message shapes per file name.
WITH lines AS (SELECT DISTINCT ON (instance_id, path, seq) * FROM log_lines),
d AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name,
         regexp_replace(regexp_replace(string_split(message, chr(10))[1], '[0-9]+', '#', 'g'), '^\s+|\s+$', '', 'g')
           AS shape
  FROM lines WHERE message IS NOT NULL
), c AS (SELECT file_name, shape, count(*) AS lines FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY lines DESC, shape) AS rank FROM c)
SELECT file_name, CAST(rank AS INTEGER) AS rank, shape, lines FROM r WHERE rank <= 5
