"""Table schemas, readers, CSV ingest and snapshot folders."""
