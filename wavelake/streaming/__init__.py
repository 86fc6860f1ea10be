"""Incremental ingestion of new deliveries with Structured Streaming."""
