"""DataFrame transformations that depend on column schemas, but not on storage paths or the current time."""
