"""Structured Streaming jobs: deduplicated ingestion, dimension upserts, running counts.

Progress lives in a checkpoint in the cluster's shared folder, so a stopped
or failed query restarts where it left off. Sinks are idempotent per
micro-batch: a batch that is replayed after a failure rewrites the same rows.
"""
