"""Structured Streaming sources and micro-batch sinks shared by the continuous jobs."""
