"""Structured Streaming jobs. Each takes a stream, a table path and a checkpoint path and starts a query."""
