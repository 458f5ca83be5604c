"""Continuous jobs on Structured Streaming with checkpointed, exactly-once
sinks."""
