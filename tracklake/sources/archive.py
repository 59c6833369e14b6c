"""Track files packed in tar, tar.gz or tgz archives, read without extraction.

Each archive is streamed by path in one task (gzip cannot be split), so the
parallelism comes from many archives; members are emitted as rows
``archive, path, length, content`` and repartitioned before decoding.
Only regular files are read: links and devices are ignored, and nothing is
written to local disk. An archive with an absolute member name or a ``..``
component, or with no matching member, is rejected.
"""

from __future__ import annotations

import fnmatch
import gzip
import io
import posixpath
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tracklake.errors import UnsafeArchiveError

ARCHIVE_SUFFIXES = (".tar", ".tar.gz", ".tgz")

MEMBERS = StructType(
    [
        StructField("archive", StringType()),
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def is_archive_path(path: str) -> bool:
    return path.lower().endswith(ARCHIVE_SUFFIXES)


def is_safe_member(name: str) -> bool:
    """A relative member name that stays inside the archive root."""
    if name.startswith("/") or name.startswith("\\"):
        return False
    return ".." not in posixpath.normpath(name).split("/") and not posixpath.normpath(name).startswith("..")


def _open(path: str):
    import pyarrow.fs as pafs

    if "://" not in path:
        return open(path, "rb")
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_stream(inner)


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") and not uri.startswith("file://") else (
        uri[len("file://"):] if uri.startswith("file://") else uri
    )


def _members(glob: str):
    arrow = pa.schema([("archive", pa.string()), ("path", pa.string()), ("length", pa.int64()), ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("path").to_pylist():
                found = 0
                with _open(_local(archive)) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
                    for member in tar:
                        if not is_safe_member(member.name):
                            raise UnsafeArchiveError(f"{archive}: unsafe member {member.name!r}")
                        if not member.isreg() or not fnmatch.fnmatch(posixpath.basename(member.name), glob):
                            continue
                        data = tar.extractfile(member).read()
                        found += 1
                        yield pa.RecordBatch.from_pylist(
                            [{"archive": archive, "path": f"{archive}!/{member.name}", "length": len(data), "content": data}],
                            schema=arrow,
                        )
                if not found:
                    raise UnsafeArchiveError(f"{archive}: no {glob} members")

    return run


def scan_archives(spark: SparkSession, archives: DataFrame, glob: str = "*.h5", partitions: int | None = None) -> DataFrame:
    """Members of the archives listed in ``archives.path``, as file rows.

    The result has the columns of :func:`read_track_files`, so it feeds the
    same decode job. Members are repartitioned so decoding is not bound to
    one task per archive.
    """
    spread = archives.select("path").repartition(spark.sparkContext.defaultParallelism)
    members = spread.mapInArrow(_members(glob), MEMBERS)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(n)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive files under ``root`` (by suffix), without reading them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
        .where("lower(path) like '%.tar' or lower(path) like '%.tar.gz' or lower(path) like '%.tgz'")
    )


def _checked_members(tar: tarfile.TarFile, stream: io.BufferedIOBase) -> dict[str, tarfile.TarInfo]:
    """The last member of each resolved path; raises when the archive is unsafe, empty or incomplete."""
    last = {}
    for member in tar:
        if not is_safe_member(member.name):
            raise UnsafeArchiveError(f"unsafe member {member.name!r}")
        last[posixpath.normpath(member.name)] = member
    stream.seek(tar.offset)
    end = stream.read(tarfile.BLOCKSIZE)
    if len(end) < tarfile.BLOCKSIZE or any(end):
        raise tarfile.ReadError("the archive ends too early")
    while stream.read(1 << 20):  # a packed stream checks its length and sum at its end
        pass
    if not last:
        raise UnsafeArchiveError("no members")
    return last


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ["archive", "path", "length", "content", "rejected"]
    types = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
    row = lambda *values: pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], columns)
    for batch in batches:
        for archive, content in zip(*batch.columns, strict=True):
            data = content.as_py()
            stream = io.BytesIO(data)
            if data[:2] == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            try:
                with tarfile.open(fileobj=stream, mode="r:") as tar:
                    for path, member in _checked_members(tar, stream).items():
                        name = posixpath.basename(path)
                        if member.isreg() and name.endswith(".h5") and name[0] not in "._":
                            yield row(archive.as_py(), path, member.size, tar.extractfile(member).read(), None)
            except (UnsafeArchiveError, tarfile.TarError, OSError, EOFError, zlib.error) as error:
                yield row(archive.as_py(), None, None, None, f"{type(error).__name__}: {error}")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Track files in archives given as rows (archive, content), and the archives that were rejected.

    A file's row has its archive, resolved path, length and content. An archive that is
    unsafe, empty or incomplete has one row with the reason in ``rejected`` instead.
    Each archive is checked to its end before any of its files is read, and its files
    are read one at a time. Rows whose name has no archive suffix are passed over.
    """
    suffixes = [F.lower("archive").endswith(suffix) for suffix in ARCHIVE_SUFFIXES]
    named = archives.where(suffixes[0] | suffixes[1] | suffixes[2]).select("archive", "content")
    return named.mapInArrow(_unpack, "archive string, path string, length long, content binary, rejected string")
