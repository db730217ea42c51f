-- The executions with the business data entity in their name.
SELECT *, regexp_replace(execution_name, '^(.+)_[0-9]+_[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}.*$', '\1', 's')
    AS bde_name
FROM execution_history
