-- The status of every data test.
SELECT * EXCLUDE (is_test) FROM node_run_status WHERE is_test
