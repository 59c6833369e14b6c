"""Online packing: every id in one place, no padding, and ids equal to the tokenizer's. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tracklake.llm.online_packing import OnlinePacker, Piece, default_tokenizer, pack_online


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["window", "fills", "evenly", "don't", "3rd", "naïve", "—", "x=1;", "\n", " "]
    made = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(60)]
    return [*made, *made[:2], None, "", " ", "  two\n \n gaps\t ", "a <|endoftext|> b", "é" * 3000, "日本語 　x", "word " * 900]


def test_pieces_rebuild_the_ids_and_fill_the_windows(spark):
    from tokenizers import Tokenizer

    tokenizer, rows = Tokenizer.from_str(default_tokenizer()), texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id long, text string, start int").repartition(3)
    documents, windows = {}, {}
    for r in pack_online(docs, default_tokenizer(), 64).collect():
        documents.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    assert set(documents) == set(range(len(rows)))
    for doc, pieces in documents.items():
        ids = [n for start, part, _ in sorted(pieces) for n in part]
        assert ids == [*tokenizer.encode(rows[doc] or "", add_special_tokens=False).ids, 1]
        starts = [start for start, _, _ in sorted(pieces)]
        assert starts == np.cumsum([0, *(len(part) for _, part, _ in sorted(pieces))])[:-1].tolist()
        assert {total for _, _, total in pieces} == {len(ids)}
    for places in windows.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) in (1, 2, 4, 8, 16, 32, 64)
    assert sum(sum(n for _, n in w) < 64 for w in windows.values()) <= 3 * 6  # a few for each task


def test_few_documents_are_cut():
    rng, packer = np.random.default_rng(1), OnlinePacker(100)
    sizes = rng.integers(1, 60, 20_000)
    windows = [w for n, size in enumerate(sizes) for w in packer.add(Piece(n, 0, np.zeros(size, "<u4"), int(size)))]
    assert all(sum(len(p.ids) for p in w) == 100 for w in windows)
    assert sum(map(len, packer.windows)) < 200  # open windows, which the end has to cut
    windows += packer.finish()
    pieces = [p for w in windows for p in w]
    assert sum(len(p.ids) for p in pieces) == sizes.sum()
    assert len(pieces) - len(sizes) < 200


@pytest.mark.parametrize("size", [1, 50, 99])
def test_a_window_goes_where_squares_rise_least(size):
    packer = OnlinePacker(100)
    packer.levels[[10, 49, 50, 51]] = [3, 1, 4, 2]

    def squares(level: int) -> int:
        after = packer.levels.copy()
        after[level] -= level > 0
        after[level + size] += level + size < 100
        return int((after**2).sum())

    allowed = [n for n in range(101 - size) if n == 0 or packer.levels[n]]
    assert squares(packer.level_for(size)) == min(map(squares, allowed))


def test_an_empty_table_has_no_pieces(spark):
    assert pack_online(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
