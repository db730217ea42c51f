"""Input schemas, readers, writers and persistent tables."""
