"""Jobs that load, maintain and read the data lake tables."""
