"""Data sources and sinks: captures, topics, spool folders and stored tables."""
