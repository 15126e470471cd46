"""Data sources and sinks: topics, input tables, partitioned tables and working directories."""
