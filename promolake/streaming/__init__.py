"""Streaming pipeline: the producer, the consumer and tables updated incrementally from campaign messages."""
