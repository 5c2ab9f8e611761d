"""Incremental (Structured Streaming) versions of the fetch and clean jobs."""
