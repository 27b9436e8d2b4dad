"""Structured Streaming jobs with restartable, idempotent sinks.

Progress lives in each query's checkpoint. Sinks are ``foreachBatch``
functions that can be replayed for the same epoch without changing the
result: keyed merges keep the best row per key, appends skip keys already
stored, and per-epoch side outputs overwrite their own epoch folder.
"""
