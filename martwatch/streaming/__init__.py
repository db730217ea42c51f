"""Structured Streaming jobs that incrementally update persistent tables.

Jobs that accept arbitrarily late data cannot use a watermark to evict Spark's state, so they store
their state in the tables instead. Each job keeps its tables and checkpoint together in one folder
and resumes from there on restart.
"""
