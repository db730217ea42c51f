-- One clean row per sheet row, dependency and lookup.
WITH by_dependency AS (
    SELECT * EXCLUDE (dependencies) REPLACE (
        unnest(if(len(dependencies) = 0 OR upper(base_bde_dependancy) = 'N/A', [NULL], dependencies))
            AS base_bde_dependancy)
    FROM sheet_row_lists
    WHERE coalesce(entity, model_view, base_bde_trigger, base_bde_time_travel, base_bde_dependancy,
                   dependent_bde_time_travel, parallel_lookup, reference_lookup, base_bde_time_travel_status)
          IS NOT NULL
), by_lookup AS (
    SELECT * EXCLUDE (lookups) REPLACE (
        unnest(if(len(lookups) = 0 OR upper(parallel_lookup) = 'N/A', [NULL], lookups)) AS parallel_lookup)
    FROM by_dependency
)
SELECT sheet_id, row_no, nullif(nullif(nullif(COLUMNS(* EXCLUDE (sheet_id, row_no)), ''), 'N/A'), 'n/a')
FROM by_lookup
