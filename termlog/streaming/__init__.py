"""Continuous jobs: Structured Streaming file sources feeding batch-wise state updates.

Each job reads newly landed Parquet files with ``readStream``, processes every
micro-batch with ``foreachBatch`` and commits the new state as one snapshot per
batch id, so a batch replayed after a restart is recognised and skipped. The
stream's own checkpoint records which files were read.
"""
