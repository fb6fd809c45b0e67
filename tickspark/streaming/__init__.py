"""Structured Streaming jobs: the producer, the consumer and the tables they maintain."""
