"""Errors raised by jobs that need data to exist."""


class DatasetPathError(FileNotFoundError):
    """The dataset root is missing or holds no track files."""


class NoSongsError(RuntimeError):
    """Ingest produced an empty songs table."""


class UnsafeArchiveError(DatasetPathError):
    """An archive is empty or has a member that would escape its root."""
