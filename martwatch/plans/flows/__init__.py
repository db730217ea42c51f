"""Data flows between tables and feeds, built from manually maintained relationship sheets and table path lists."""
