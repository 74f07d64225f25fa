"""Structured Streaming ingestion.

Each stream reads a table folder with the file source, so the checkpoint
records which files were taken in: a restart with the same checkpoint takes
nothing twice, and a new checkpoint replays everything.  Micro-batches are
upserted into versioned tables with ``foreachBatch``; every upsert is
idempotent, so a batch replayed after a failure changes nothing.
"""
