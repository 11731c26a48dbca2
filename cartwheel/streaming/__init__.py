"""Structured Streaming jobs over landed feed files.

Landed files are read with the file stream source; each micro-batch runs
the batch operators in `foreachBatch` and writes to its own batch folder,
so the checkpointed offsets plus idempotent batch writes give exactly-once
results across restarts and retries.
"""
