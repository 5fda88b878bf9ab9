"""Structured Streaming jobs: the input topic as a table, the three queries
as streams with event-time windows, sinks and run metrics."""
