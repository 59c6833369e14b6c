"""Packing documents into training windows one by one, as they are read.

A document goes into the open window that keeps the sum of squares of the numbers of
open windows by fill level smallest. Levels that few documents can complete then stay
rare, so that nearly all windows end full without any document being cut. A task packs
its own documents: nothing is shuffled, and only open windows are held.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.byte_tokens import byte_encoding

LENGTH = 2048
END = 1  # id after each document
WINDOWS_PER_BATCH = 500


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class OnlinePacker:
    """Windows of ``capacity`` ids; ``add`` and ``finish`` give those that are complete, as lists of pieces."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)  # open windows by fill level
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def level_for(self, size: int) -> int:
        """The fill level to put ``size`` ids on; 0 opens a window. Of equally good ones, the fullest."""
        now, then = self.levels[: self.capacity - size + 1], self.levels[size:]
        rise = 2 * (then - now) + 2
        rise[0] -= 1  # no open window is used up
        rise[-1] -= 1  # the window is complete
        rise[1:][now[1:] == 0] = np.iinfo(np.int64).max
        return len(rise) - 1 - int(np.argmin(rise[::-1]))

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Place a document; one longer than a window first fills windows of its own."""
        while len(document.ids) >= self.capacity:
            full, document = document.cut(self.capacity)
            yield [full]
        if not len(document.ids):
            return
        level = self.level_for(len(document.ids))
        window = [document]
        if level:
            self.levels[level] -= 1
            window = [*self.windows[level].pop(), document]
        level += len(document.ids)
        if level == self.capacity:
            yield window
        else:
            self.levels[level] += 1
            self.windows[level].append(window)

    def finish(self) -> Iterator[list[Piece]]:
        """Complete the fullest open windows with pieces of the emptiest; the last one is cut into powers of two."""
        left = deque(window for level in reversed(self.windows) for window in level)
        while left:
            window = left.popleft()
            room = self.capacity - sum(len(p.ids) for p in window)
            while room and left:
                piece, rest = left[-1].pop().cut(room)
                window.append(piece)
                room -= len(piece.ids)
                if len(rest.ids):
                    left[-1].append(rest)
                if not left[-1]:
                    left.pop()
            yield from self.powers_of_two(window) if room else [window]

    def powers_of_two(self, window: list[Piece]) -> Iterator[list[Piece]]:
        total = sum(len(p.ids) for p in window)
        for size in (1 << n for n in reversed(range(total.bit_length())) if total >> n & 1):
            part = []
            while size:
                piece, rest = window.pop(0).cut(size)
                part.append(piece)
                size -= len(piece.ids)
                if len(rest.ids):
                    window.insert(0, rest)
            yield part


def default_tokenizer() -> str:
    """The JSON definition of the tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack_online(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack every row's text into windows of ``length`` ids, all full but a few whose length is a power of two.

    One row per piece: doc_id, start (the document's ids before it), ids (as
    little-endian 32-bit numbers), doc_tokens (of the whole document, its end id
    included), sequence_id and offset (the piece's place there). A NULL text is an
    empty one, which has its end id alone; repeated rows are packed each. Other columns
    are neither read nor returned. All pieces of a sequence come from one task, and only
    the last windows of a task take pieces of documents that were cut to fit.
    """
    kind = docs.schema["doc_id"].dataType
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:  # a broadcast value lives as long as its worker process
            shared.value["encoder"] = byte_encoding(shared.value["tokenizer"])
        encode, packer = shared.value["encoder"].encode_to_numpy, OnlinePacker(length)
        made = TaskContext.get().partitionId() << 33
        id_type = None

        def documents() -> Iterator[Piece]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                for doc, text in zip(*batch.columns, strict=True):
                    ids = np.append(encode(text.as_py() or "", allowed_special="all").astype("<u4"), np.array([END], "<u4"))
                    yield Piece(doc.as_py(), 0, ids, len(ids))

        def windows() -> Iterator[list[Piece]]:
            for document in documents():
                yield from packer.add(document)
            yield from packer.finish()

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        rows: list[tuple] = []
        for number, window in enumerate(windows(), 1):
            offset = 0
            for piece in window:
                rows.append((piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, made + number, offset))
                offset += len(piece.ids)
            if number % WINDOWS_PER_BATCH == 0:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, with a checksum of their ids, and their places in training windows of 2,048 ids."""
    pieces = pack_online(tables.read(spark, root, "documents"), default_tokenizer())
    length, checksum = (F.octet_length("ids") / 4).cast("long"), F.crc32("ids")
    return pieces.select("doc_id", "start", length.alias("length"), checksum.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
