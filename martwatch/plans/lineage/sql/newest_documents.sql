-- Each project's newest file of each name, if it is a JSON object.
SELECT project_id, file_name, try_cast(content AS JSON) AS document
FROM project_files
WHERE file_name LIKE '%.json'
QUALIFY file_id = max(file_id) OVER (PARTITION BY project_id, file_name) AND json_type(document) = 'OBJECT'
