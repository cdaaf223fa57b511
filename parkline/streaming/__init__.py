"""Structured Streaming jobs: continuous summaries, index refresh and seat booking.

Every job reads a file stream, keeps what must outlive a batch either in
Spark's state store (checkpointed) or in tables written once per batch id,
and can be stopped and restarted on the same checkpoint without losing or
repeating work.
"""
