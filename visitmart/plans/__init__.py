"""Batch jobs: client mart, event split, user-item matrix, metrics and ingestion."""
