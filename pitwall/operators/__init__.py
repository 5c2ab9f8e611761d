"""Lap-table operators: ingest, clean, metrics, clustering, exploration, quality."""
