"""Finding and removing passages of benchmark items in documents.

The items' normalised words make a generalised suffix automaton. Each document is
streamed through it once; wherever the longest run shared with an item reaches a
window of ``width`` words, the window's words are hit. An item of fewer words is
one window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.automaton import WordAutomaton
from tracklake.llm.words import plain_words

WIDTH = 10
BLOCK_CHARS = 4_000_000  # item text in one automaton, about; it takes some hundred bytes a word

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def item_blocks(items: DataFrame) -> list:
    """Broadcast lists of (item_id, text), each small enough for one automaton.

    Items beyond the first block are read in further blocks, so that a task holds
    one automaton at a time however many items there are.
    """
    spark = items.sparkSession
    items = items.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    of = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    rows = ([tuple(r) for r in items.filter(of == n).collect()] for n in range(blocks))
    return [spark.sparkContext.broadcast(sorted(set(r), key=str)) for r in rows]


def item_automaton(items: list[tuple[str, str]], width: int) -> WordAutomaton:
    words = [(item, plain_words(text.encode())) for item, text in items]
    automaton = WordAutomaton()
    for n, (_, row) in enumerate(words):
        automaton.add(n, row)
    for item, row in words:
        if row:
            automaton.mark(item, row, min(width, len(row)))
    return automaton.finish()


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as disjoint spans (first, after the last), in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def overlaps(texts: list[bytes | None], blocks: list, width: int, held: dict) -> Iterator[tuple[int, list, set]]:
    """(number of words, hit spans of words, items) of each text. ``held`` keeps the last automaton."""
    found = [(0, [], set()) for _ in texts]
    for n, block in enumerate(blocks):
        if n not in held:
            held.clear()
            held[n] = item_automaton(block.value, width)
        find = held[n].find
        for at, text in enumerate(texts):
            words = plain_words(text or b"")
            _, spans, items = found[at]
            for last, length, labels in find(words)[0]:
                spans.append((last - length + 1, last + 1))
                items.update(labels)
            found[at] = (len(words), merged(spans), items)
    if not blocks:
        found = [(len(plain_words(text or b"")), [], set()) for text in texts]
    yield from found


def find_overlaps(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row of (doc_id, n_words, n_hit, spans, items) for each row of ``docs``.

    ``spans`` holds [first word, word after the last] of the hit places and ``items``
    the sorted ids of the items found there (an item without an id hits, but has no
    entry). A NULL text has no words. Other columns of ``docs`` are not read.
    """
    blocks = item_blocks(items)

    def run(batches):
        held: dict = {}
        for batch in batches:
            rows = list(overlaps(batch.column(1).to_pylist(), blocks, width, held))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([n for n, _, _ in rows], pa.int64()),
                    pa.array([sum(b - a for a, b in spans) for _, spans, _ in rows], pa.int64()),
                    pa.array([[[a, b] for a, b in spans] for _, spans, _ in rows], pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(x for x in found if x is not None) for _, _, found in rows], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "n_hit", "spans", "items"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_hit long, spans array<array<long>>, items array<string>"
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given words and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    kept, at = [], 0
    for first, after in spans:
        kept.append(text[at : places[first][0]])
        at = places[after - 1][1]
    return "".join([*kept, text[at:]])


def remove_overlaps(docs: DataFrame, items: DataFrame, width: int = WIDTH, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that items hold, with all its columns.

    A document of which over a share ``most`` of the words is hit goes. ``n_chars``, if
    there is such a column, follows the new text. Untouched rows stay as they are.
    """
    blocks = item_blocks(items)
    names = docs.columns
    at = names.index("text")

    def run(batches):
        held: dict = {}
        for batch in batches:
            texts = batch.column(at).to_pylist()
            rows = list(overlaps([t and t.encode() for t in texts], blocks, width, held))
            keep = []
            changed = {}
            for n, (words, spans, _) in enumerate(rows):
                hit = sum(b - a for a, b in spans)
                keep.append(hit <= most * words)
                if hit and keep[-1]:
                    changed[n] = texts[n] = without_spans(texts[n], spans)
            if changed:
                columns = batch.columns
                columns[at] = pa.array(texts, batch.schema.field(at).type)
                if "n_chars" in names:
                    sizes = columns[names.index("n_chars")]
                    new = [len(changed[n]) if n in changed else size for n, size in enumerate(sizes.to_pylist())]
                    columns[names.index("n_chars")] = pa.array(new, sizes.type)
                batch = pa.record_batch(columns, schema=batch.schema)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = find_overlaps(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
