"""Build monitoring: transforms raw log lines into events, records, model statuses and reports.

An invocation is one build run, and a node is a model or data test within that run. Logs are ordered by
`logged_at`, then `event_id`.
"""
