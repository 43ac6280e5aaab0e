"""Structured Streaming forms of the jobs.

Streams read the tables' Parquet files as a file source. Every job writes
through a checkpoint, so a restart resumes where the last committed
micro-batch ended; per-batch outputs are written under their batch id, so a
replayed batch overwrites its own files instead of adding to them.
"""

__all__ = []
