"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from tracklake.jobs import dashboard, explore, notebooks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_are_top_k(spark, root):
    for df in (dashboard.top_songs(spark, root), dashboard.top_fast_tracks(spark, root),
               explore.explore_page(spark, root), notebooks.top_dated_songs(spark, root)):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_scans_prune_columns_and_push_filters(spark, root):
    df = dashboard.yearly_peak(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(row_index,0)" in text
    meta_scan = [line for line in text.splitlines() if "song_metadata" in line][0]
    assert "genre" not in meta_scan and "artist_mbid" not in meta_scan


def test_song_dedup_limits_rows_before_the_shuffle(spark, root):
    text = plan_text(dashboard.overview(spark, root))
    assert "WindowGroupLimit" in text


def test_rhythm_arrays_are_shuffled_once(spark, root):
    """Planned as at scale (no broadcast joins), only one exchange carries the arrays."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (notebooks.join_track_rhythm(spark, root), notebooks.song_wide_table(spark, root)):
            lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
            exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
            carrying = 0
            for i in exchanges:
                below = "\n".join(lines[i + 1:i + 4])
                if "bars_start" in below:
                    carrying += 1
            assert carrying == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_metadata_scans_read_only_needed_columns(spark, root):
    plan = plan_text(notebooks.metadata_shape(spark, root))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas == ["struct<source_file:string,row_index:int>"]
