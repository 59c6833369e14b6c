"""tracklake: a Spark-native analytics library for music-track catalogs.

It turns the record datasets decoded from per-track files (metadata, audio
analysis, release year, rhythm series) into one cleaned ``songs`` table and
computes rankings, yearly trends, audio-feature distributions, table merges
and a searchable, exportable catalog from it. Every operator is a lazy
DataFrame -> DataFrame function; the caller owns the SparkSession.
"""

import sys

from pyspark import cloudpickle

from tracklake.errors import DatasetPathError, NoSongsError, UnsafeArchiveError

# Functions that run on executors (file decoding, archive reading, stream
# state) are shipped with the task by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DatasetPathError", "NoSongsError", "UnsafeArchiveError"]
