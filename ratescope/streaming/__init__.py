"""Incremental jobs: streaming unit totals and idempotent merges of incident batches."""
