"""Structured Streaming jobs for consent filtering, time alignment and aggregation.

Readings can arrive weeks late or from clocks set to 1970 or 2099, and none may be dropped, so no
watermark is safe and state could never be evicted. These jobs therefore store their history in
tables and read only the part relevant to each micro-batch. Writes are keyed by batch ID, making
them idempotent: a restarted job neither loses nor duplicates rows.
"""
