-- Where each name is met first.
SELECT name, level, file_id
FROM level_cells
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_id, line, level) = 1
