"""Source tables: declared schemas, readers and the report sinks."""
