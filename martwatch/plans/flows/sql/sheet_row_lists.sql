-- The filled sheet rows with the non-empty items of their two lists.
SELECT *,
       list_filter(regexp_split_to_array(coalesce(base_bde_dependancy, ''), '[\t-\r\x85\pZ]*,[\t-\r\x85\pZ]*'),
                   lambda item: item <> '') AS dependencies,
       list_filter(regexp_split_to_array(coalesce(parallel_lookup, ''), '[\t-\r\x85\pZ]*,[\t-\r\x85\pZ]*'),
                   lambda item: item <> '') AS lookups
FROM filled_sheet_rows
