"""Continuous versions of the jobs on Structured Streaming.

Every stream reads a landing folder of Parquet files (the raw posts or feed
entries, in arrival order), keeps its progress in a checkpoint folder, and
writes each micro-batch into its own ``batch_id=<n>`` folder of the output
table, so a batch replayed after a restart replaces what it wrote before.
Readers of each table fold the batches into one row per key.
"""
