"""Structured Streaming jobs: incremental small-teams counts and page ingestion."""
