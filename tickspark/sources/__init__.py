"""Data sources and sinks: landing tables, topics, the hot store and the data lake."""
