"""Field profiles and feature correlations, compared with plain Python and pandas."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from tests.model import Model, clean
from tracklake.jobs import songs as jobs
from tracklake.operators.position import running_totals
from tracklake.plans import profiles


def test_running_totals(spark):
    rows = [(i * 37 % 101, i % 7, None if i % 10 == 0 else 1) for i in range(101)]
    got = running_totals(spark.createDataFrame(rows, "at int, n int, m int"), ["at"], ["n", "m"]).collect()
    n = m = 0
    for want, row in zip(sorted(rows), sorted(got), strict=True):
        assert tuple(row) == (*want, n, m)
        n, m = n + want[1], m + (want[2] or 0)


def correlation(x: pd.Series, y: pd.Series) -> float | None:
    return None if x.nunique() < 2 or y.nunique() < 2 else x.corr(y)


def check_correlations(songs: pd.DataFrame, got: list) -> None:
    usable = songs[list(profiles.FEATURES)].astype(float)
    usable = usable.where(usable.abs() < math.inf)
    usable[["tempo", "duration"]] = usable[["tempo", "duration"]].where(lambda v: v > 0)
    found = {(r.feature_a, r.feature_b): r for r in got}
    assert len(got) == 21 and set(found) == set(combinations(profiles.FEATURES, 2))
    for (a, b), row in found.items():
        both = usable[[a, b]].dropna()
        assert row.song_count == len(both)
        assert row.pearson == pytest.approx(correlation(both[a], both[b]), abs=1e-9)
        assert row.spearman == pytest.approx(correlation(both[a].rank(), both[b].rank()), abs=1e-9)


def test_feature_correlations(spark, root):
    check_correlations(pd.DataFrame(Model(root).songs), jobs.feature_correlations(spark, root).collect())


def test_correlations_of_few_and_constant_songs(spark):
    # Invented songs: the year is constant, a tempo is 0 and a score infinite.
    rows = [(f"f{i}", float("inf") if i == 2 else i / 10, 2000, 0.5 - i % 3, i * i / 7, 0.0 if i == 1 else 90.0 + i, 200.0, None) for i in range(9)]
    schema = "source_file string, song_hotttnesss double, year int, artist_familiarity double, artist_hotttnesss double, tempo double, duration double, loudness double"
    table = spark.createDataFrame(rows, schema)
    check_correlations(table.toPandas(), profiles.feature_correlations(table).collect())
    empty = profiles.feature_correlations(table.limit(0)).collect()
    assert len(empty) == 21 and all(tuple(r)[2:] == (0, None, None) for r in empty)


def test_profile_track_fields(spark, root):
    got = {(r.table_name, r.field): tuple(r)[2:] for r in jobs.profile_track_fields(spark, root).collect()}
    model, want = Model(root), {}
    for table in profiles.PROFILED:
        rows = list({repr(r): r for r in model.rows(table)}.values())
        for field in rows[0].keys() - {"source_file", "row_index"}:
            values = [clean(r[field]) if isinstance(r[field], bytes) else r[field] for r in rows]
            values = [v for v in values if v is not None and v == v]
            counts = Counter(values)
            top, n = min(counts.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            text = isinstance(top, str)
            ends = (None, None) if text or not values else (min(values), max(values))
            want[table, field] = (len(rows), len(values), len(counts), top if text else None, None if text else top, n, *ends)
    assert len(got) == 53 and got == want
