"""Readers: decoded record tables, file listings, track files, archives, CSV."""

from tracklake.sources.tables import TrackTables, read_tables
from tracklake.sources.workspace import scratch_path, shared_dir

__all__ = ["TrackTables", "read_tables", "scratch_path", "shared_dir"]
