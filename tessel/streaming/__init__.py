"""Structured Streaming versions of the loads, the replay and the log counters."""
