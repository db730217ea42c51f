-- The flows between adjacent levels.
SELECT level AS source_level, name AS source, target_level, target, sum(amount)::BIGINT AS value
FROM (
    SELECT *, lead(level) OVER path AS target_level, lead(name) OVER path AS target
    FROM level_cells
    WINDOW path AS (PARTITION BY file_id, line ORDER BY level)
)
WHERE name IS NOT NULL AND target IS NOT NULL
GROUP BY ALL
