"""Readers and writers for the landed tables and the job outputs."""

from pitwall.sources.tables import (
    LandedTables,
    load_tables,
    read_calendar,
    read_feed,
    read_track_types,
    table_path,
)

__all__ = [
    "LandedTables",
    "load_tables",
    "read_calendar",
    "read_feed",
    "read_track_types",
    "table_path",
]
