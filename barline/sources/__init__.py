"""Table readers with declared schemas, and file sinks."""
