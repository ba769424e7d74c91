"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller configures the checkpoint and
trigger. Source rows can be committed weeks late with timestamps that are off by years, so no job sets an event-time
watermark or drops late data. State that grows with data volume is kept in tables rather than in the state store.
Every micro-batch ends with a merge that writes only changed rows, so replaying a batch is idempotent.
"""
