-- The flows between names on whichever levels.
SELECT source, target, sum(value)::BIGINT AS weight FROM level_flow_links GROUP BY ALL
