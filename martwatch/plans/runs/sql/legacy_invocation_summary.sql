-- Each duration record of the old files, with its invocation's first closing message.
SELECT file_id, invocation_id, start_time, end_time, duration AS total_duration_s,
       coalesce((SELECT first(coalesce(message, '') ORDER BY line) FROM legacy_record_rows s
                 WHERE s.file_id = d.file_id AND s.invocation_id = d.invocation_id AND s.status = 'EXECUTION_STATUS'),
                'N/A') AS status_message
FROM legacy_record_rows d
WHERE status = 'EXECUTION_DURATION'
