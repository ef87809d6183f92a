"""Incremental versions of the landing, scoring, training-monitor and results jobs.

Each function takes a streaming DataFrame plus sink and checkpoint folders and
returns the started ``StreamingQuery`` (or queries). State lives in the
checkpoint, so a stopped query resumes where it left off; sinks are either
Spark's exactly-once file sink or a change log written per micro-batch, where
a replayed batch overwrites its own folder. ``read_*`` functions give the
current table from a sink.
"""
