"""Readers of the job's tables, payload decoding and append-only sinks."""
