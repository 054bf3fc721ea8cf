"""Structured Streaming jobs over landed batches: bronze, gold, run accounting and current listings."""
