-- The edges that each sheet's first entity reaches.
WITH RECURSIVE reached AS (
    SELECT sheet_id, src_stage, min(src) AS src FROM relationship_edges WHERE src_stage = 'Entity' GROUP BY ALL
    UNION
    SELECT sheet_id, dst_stage, dst FROM reached JOIN relationship_edges USING (sheet_id, src_stage, src)
)
SELECT * FROM relationship_edges SEMI JOIN reached USING (sheet_id, src_stage, src)
