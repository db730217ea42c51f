-- The names on each level, numbered by first appearance.
SELECT level, name, row_number() OVER (ORDER BY level, first_seen) - 1 AS node_id,
       (SELECT coalesce(sum(value), 0) FROM level_flow_links WHERE target_level = level AND target = name)::BIGINT
           AS inflow,
       (SELECT coalesce(sum(value), 0) FROM level_flow_links WHERE source_level = level AND source = name)::BIGINT
           AS outflow
FROM (SELECT level, name, min([file_id, line]) AS first_seen FROM level_cells WHERE name IS NOT NULL GROUP BY ALL)
