"""Incremental maintenance of the panel and its summaries.

``store`` keeps a panel table that batches upsert into without rewriting or
deleting earlier files; the stream jobs feed it (or a running aggregate)
from Structured Streaming sources with checkpointed progress.
"""
