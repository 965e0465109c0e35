"""Structured Streaming jobs over a stream of monthly trip deliveries."""
