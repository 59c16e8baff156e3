"""Idempotent jobs that incrementally update stored tables from new crawls and reviews."""
