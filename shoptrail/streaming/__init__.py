"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks because late events must never be dropped. Event-level history is kept
in day-partitioned tables rather than in the state store, so each micro-batch reads only the
partitions it affects.
"""
