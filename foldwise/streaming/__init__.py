"""Structured Streaming jobs with checkpointed, replay-safe sinks.

Sinks written from foreachBatch put each micro-batch in its own folder named
by the batch id and overwrite it, so a batch replayed after a restart
replaces its own output instead of adding to it; progress lives in the
stream's checkpoint.
"""
