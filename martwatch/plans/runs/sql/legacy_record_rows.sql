-- The typed data lines of the old record files.
WITH split AS (
    SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM project_files WHERE file_name = 'legacy_runs.csv'
), cells AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line,
           list_transform(regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')) AS c
    FROM split
)
SELECT file_id, line, c[1] AS invocation_id, c[3] AS entity, c[4] AS model_name,
       try_cast(c[5] AS TIMESTAMP) AS start_time, try_cast(c[6] AS TIMESTAMP) AS end_time,
       try_cast(c[7] AS DOUBLE) AS duration, c[8] AS status, c[9] AS message, c[10] AS thread
FROM cells
WHERE line > 1
