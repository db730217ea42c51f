"""Monitoring for workflow executions and batch job runs."""

# Default glob pattern for the names of monitored workflows and jobs.
DEFAULT_PATTERN = "raw-to-base-*-eu-west-1"
