"""Structured Streaming sources, sinks and the live jobs over the record topic."""
