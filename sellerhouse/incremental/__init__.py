"""Incremental updates to stored tables without a full rebuild. Every step is idempotent."""
