"""Continuous versions of the loads.

Each job reads its raw table as a file stream, processes every micro-batch
with ``foreachBatch`` and upserts into a Parquet table in the shared folder.
The stream position lives in the checkpoint and every batch write is an
idempotent keyed merge, so a restart replays at most one batch and changes
nothing it already wrote.
"""
