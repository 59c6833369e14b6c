"""Continuous and incremental ingest of track files into the songs table."""

from tracklake.streaming.incremental import committed_runs, ingest_increment, replay_ingest, stored_songs
from tracklake.streaming.songs_stream import (
    LISTING_SCHEMA,
    current_overview,
    current_songs,
    start_file_stream,
    start_song_stream,
)

__all__ = [
    "LISTING_SCHEMA",
    "committed_runs",
    "current_overview",
    "current_songs",
    "ingest_increment",
    "replay_ingest",
    "start_file_stream",
    "start_song_stream",
    "stored_songs",
]
