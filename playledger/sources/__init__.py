"""Readers and writers at the edges: input tables, raw JSON pages, landing."""

from playledger.sources.pages import (
    TRACK_RECORD_SCHEMA,
    explode_page_records,
    parse_page_bodies,
)
from playledger.sources.tables import read_table

__all__ = [
    "TRACK_RECORD_SCHEMA", "explode_page_records",
    "parse_page_bodies", "read_table",
]
