-- The status of every model.
SELECT * EXCLUDE (is_test) FROM node_run_status WHERE NOT is_test
