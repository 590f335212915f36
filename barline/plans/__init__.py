"""Jobs that read the tables and wire operators together, one per query."""
