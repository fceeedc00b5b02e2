"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Rows can arrive days late, and a late row can retract an alert or merge two sessions. A watermark
would drop such rows, and a state store without one would grow unbounded. These jobs therefore keep their
state in day-partitioned tables: each micro-batch reads only the affected partitions, and processing is
idempotent, so replaying a micro-batch produces the same tables.
"""
