"""Writers: CSV exports and partitioned Parquet tables."""
from tracklake.sinks.parquet import write_partitioned

__all__ = [ "write_partitioned"]
