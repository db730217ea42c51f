-- One row per data line and level column of the accepted level files; a missing name is null.
WITH files AS (
    SELECT file_id, list_transform(regexp_split_to_array(content, '\r?\n'), lambda line: string_split(line, ','))
        AS lines
    FROM project_files WHERE file_name = 'levels.csv'
), headers AS (
    SELECT file_id, place, try_cast(regexp_extract(title, '^level([0-9]+)_table$', 1) AS INT) AS level
    FROM (SELECT file_id, unnest(lines[1]) AS title, generate_subscripts(lines[1], 1) AS place FROM files)
    WHERE level IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY file_id) >= 2
), paths AS (
    SELECT file_id, list_position(lines[1], 'count') AS count_place, unnest(lines) AS cells,
           generate_subscripts(lines, 1) AS line
    FROM files
)
SELECT file_id, line, level, nullif(cells[place], '') AS name,
       if(cells[count_place] SIMILAR TO '-?[0-9]+', try_cast(cells[count_place] AS BIGINT), 0) AS amount
FROM paths JOIN headers USING (file_id)
WHERE line > 1 AND count_place > 0
