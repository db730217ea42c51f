-- The weighted edges of each sheet's five-stage flow.
WITH cleaned AS (
    SELECT sheet_id, entity, model_view, coalesce(base_bde_trigger, '') AS feed,
           list_filter(dependencies, lambda item: upper(item) <> 'N/A') AS dependencies,
           list_filter(lookups, lambda item: upper(item) <> 'N/A') AS lookups
    FROM sheet_row_lists WHERE model_view IS NOT NULL
), by_dependency AS (
    SELECT sheet_id, feed, unnest(dependencies) AS dependency, lookups FROM cleaned
)
SELECT *, count(*) AS weight
FROM (
    SELECT sheet_id, 'Entity' AS src_stage, entity AS src, 'Model View' AS dst_stage, model_view AS dst
    FROM cleaned WHERE entity <> '' AND model_view <> ''
    UNION ALL SELECT sheet_id, 'Model View', model_view, 'Base Bde trigger', feed
    FROM cleaned WHERE model_view <> '' AND feed <> ''
    UNION ALL SELECT sheet_id, 'Base Bde trigger', feed, 'Base BDE Dependancy', dependency FROM by_dependency
    UNION ALL SELECT sheet_id, 'Base BDE Dependancy', dependency, 'Parallel lookup', unnest(lookups) FROM by_dependency
    UNION ALL SELECT sheet_id, 'Base Bde trigger', feed, 'Parallel lookup', unnest(lookups)
    FROM cleaned WHERE feed <> '' AND len(dependencies) = 0
)
GROUP BY ALL
