-- The sheet rows with merged cells filled in and white space stripped from every cell.
SELECT sheet_id, row_no,
       regexp_replace(COLUMNS(* EXCLUDE (sheet_id, row_no)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM (
    SELECT * REPLACE (
        last_value(entity IGNORE NULLS) OVER sheet AS entity,
        last_value(base_bde_time_travel_status IGNORE NULLS) OVER sheet AS base_bde_time_travel_status)
    FROM relationship_rows
    WINDOW sheet AS (PARTITION BY sheet_id ORDER BY row_no)
)
