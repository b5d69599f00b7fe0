"""Streaming ingestion of county extracts with incremental panel upkeep."""
