"""Spark jobs that build a retail data warehouse and monitor the builds that refresh it."""

__version__ = "0.1.0"
