"""Property tests: expressions agree with Python/NumPy on random inputs, and
results do not depend on partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklake.functions import clean_text, round_half_even
from tracklake.jobs import dashboard
from tracklake.plans import dashboard as dplan
from tracklake.plans.records import songs_table
from tracklake.sources.tables import read_tables

# Bytes mixing ASCII, white space, NULs, valid multi-byte UTF-8 and broken sequences.
PIECES = [b" ", b"\t", b"\x00", b"\n", b"a", b"Z", b"\xc3\xa9", b"\xe2\x80\x83", b"\xc2\xa0",
          b"\xff", b"\xc3", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\x1f", b"\xed\xa0\x80"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map(b"".join), min_size=1, max_size=40))
def test_clean_text_is_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    want = [v.decode("utf-8", "replace").replace("\x00", "").strip() or None for v in values]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50),
       st.integers(min_value=0, max_value=4))
def test_rounding_is_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v", digits)).collect()]
    assert got == [float(np.round(v, digits)) for v in values]


def test_band_counts_sum_to_audio_counts(spark, root):
    audio = dashboard.audio_overview(spark, root).first()
    assert sum(r["song_count"] for r in dashboard.tempo_bands(spark, root).collect()) == audio["songs_with_tempo"]
    assert sum(r["song_count"] for r in dashboard.duration_bands(spark, root).collect()) == audio["songs_with_duration"]


def test_results_do_not_depend_on_partitioning(spark, root):
    tables = read_tables(spark, root)
    songs = songs_table(tables)
    for parts in (1, 7):
        shuffled = songs.repartition(parts)
        for plan in (dplan.top_artists, dplan.top_songs, dplan.audio_scatter, dplan.yearly_peak):
            assert [tuple(r) for r in plan(shuffled).collect()] == [tuple(r) for r in plan(songs).collect()]


EXPLORE_TERMS = ["", " ", "a", "e ", "the", "Unknown", "o.", "ar+", "[ae]n", "x|y", "ö"]


@settings(max_examples=10, deadline=None)
@given(
    lo=st.one_of(st.none(), st.integers(1950, 2012)),
    span=st.integers(0, 40),
    floor=st.sampled_from([0.0, 0.05, 0.3, 0.5, 0.9]),
    term=st.sampled_from(EXPLORE_TERMS),
    regex=st.booleans(),
)
def test_explore_matches_model(spark, lo, span, floor, term, regex):
    import os

    from tests.model import Model
    from tracklake.plans import explore as eplan
    from tracklake.plans.explore import ExploreParams

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cache = test_explore_matches_model.__dict__.setdefault("cache", {})
    if "songs" not in cache:
        cache["songs"] = songs_table(read_tables(spark, root)).checkpoint()
        cache["model"] = Model(root)
    hi = None if lo is None else lo + span
    params = ExploreParams(lo=lo, hi=hi, floor=floor, term=term, regex=regex)
    got = sorted(r["_f"] for r in eplan.explore(cache["songs"], params).select(F.col("__source_file").alias("_f")).collect())
    want = sorted(c["_file"] for c in cache["model"].explore(lo, hi, floor, term, regex))
    assert got == want
