"""Data sources and sinks: schemas, readers, pruned scans and output storage."""
