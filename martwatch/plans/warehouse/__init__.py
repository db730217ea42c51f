"""The retail star schema: sources, staging, slowly changing dimensions, facts and their data tests."""
