-- The columns that differ between a project's two newest catalogs, if both are JSON objects.
WITH versions AS (
    SELECT project_id, try_cast(content AS JSON) AS document,
           row_number() OVER (PARTITION BY project_id ORDER BY file_id DESC) AS age
    FROM project_files WHERE file_name = 'catalog.json' QUALIFY age <= 2
), sections AS (
    SELECT project_id, age,
           try_cast(unnest([document -> '$.nodes', document -> '$.sources']) AS MAP(VARCHAR, JSON)) AS members
    FROM (FROM versions QUALIFY count(*) FILTER (json_type(document) = 'OBJECT') OVER (PARTITION BY project_id) = 2)
), entities AS (
    SELECT project_id, age, unnest(map_keys(members)) AS unique_id,
           try_cast(unnest(map_values(members)) -> '$.columns' AS MAP(VARCHAR, JSON)) AS listed
    FROM sections
), typed AS (
    SELECT project_id, age, unique_id, unnest(map_keys(listed)) AS column_name,
           unnest(map_values(listed)) ->> 'type' AS type
    FROM entities
)
SELECT project_id, unique_id, column_name,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.type AS old_type, n.type AS new_type
FROM (FROM typed WHERE age = 2) o FULL JOIN (FROM typed WHERE age = 1) n USING (project_id, unique_id, column_name)
WHERE change <> 'retyped' OR o.type IS DISTINCT FROM n.type
