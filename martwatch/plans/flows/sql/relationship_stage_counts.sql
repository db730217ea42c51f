-- The names in each stage of each sheet, and its edges, each of which has two ends.
SELECT sheet_id, count(DISTINCT name) FILTER (stage = 'Entity') AS entities,
       count(DISTINCT name) FILTER (stage = 'Model View') AS model_views,
       count(DISTINCT name) FILTER (stage = 'Base Bde trigger') AS triggers,
       count(DISTINCT name) FILTER (stage = 'Base BDE Dependancy') AS dependencies,
       count(DISTINCT name) FILTER (stage = 'Parallel lookup') AS lookups,
       count(*) // 2 AS distinct_edges, sum(weight)::BIGINT // 2 AS total_edges
FROM (
    SELECT sheet_id, unnest([src_stage, dst_stage]) AS stage, unnest([src, dst]) AS name, weight
    FROM relationship_edges
)
GROUP BY sheet_id
