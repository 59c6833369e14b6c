"""Profiles of the record tables' fields, and how strongly song features go together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tracklake.functions.cleaning import clean_number, clean_text
from tracklake.operators.position import running_totals
from tracklake.plans.songs import finite
from tracklake.sources.tables import TrackTables

PROFILED = ("song_metadata", "song_analysis", "song_years")
_PLACE = ("source_file", "row_index")
FEATURES = ("song_hotttnesss", "year", "artist_familiarity", "artist_hotttnesss", "tempo", "duration", "loudness")
_POSITIVE = ("tempo", "duration")


def profile_fields(tables: TrackTables) -> DataFrame:
    """How filled and how varied each field of the record tables is, one row per field.

    Rows are first counted by field and value, which spreads a field over all tasks;
    the rows of these counts then make the profile. A field of an empty table gets a
    row too.
    """
    values, fields = [], []
    for name in PROFILED:
        table = tables.table(name)
        cells = []
        for field in table.schema:
            if field.name in _PLACE:
                continue
            fields.append((name, field.name, None, None, 0))
            is_text = isinstance(field.dataType, BinaryType)
            text = clean_text(field.name) if is_text else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if is_text else clean_number(F.col(field.name).cast("double"))
            cells.append(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("field"), text.alias("text"), number.alias("number")))
        values.append(table.distinct().select(F.inline(F.array(*cells))))
    keys = ("table_name", "field", "text", "number")
    rows = values[0].union(values[1]).union(values[2])
    none = tables.spark.createDataFrame(fields, "table_name string, field string, text string, number double, n long")
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).union(none)
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    top = F.min(F.when(filled, F.struct(-F.col("n"), "text", "number")))
    return (
        counts.groupBy("table_name", "field")
        .agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled_count"),
            F.count(F.when(filled, 1)).alias("distinct_count"),
            top.alias("top"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        .select(
            "table_name", "field", "row_count", "filled_count", "distinct_count",
            F.col("top.text").alias("top_text"), F.col("top.number").alias("top_number"),
            F.coalesce(-F.col("top")["col1"], F.lit(0)).alias("top_count"), "min_number", "max_number",
        )
    )


def _usable(feature: str) -> Column:
    value = F.col(feature).cast("double")
    known = finite(feature) & (value > 0) if feature in _POSITIVE else finite(feature)
    return F.when(known, value)


def _correlation(x: str, y: str) -> Column:
    """The Pearson correlation; NULL for a constant, where ``corr`` divides by zero."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def feature_correlations(songs: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of each pair of features over the songs that have both.

    A value's rank depends on which songs count, so on the other feature of the pair. For
    each value, the songs that have it are counted for every other feature; running totals
    of these counts give the ranks without sorting the songs for each pair. Ranks run on
    from one feature to the next, which no correlation notices.
    """
    known = songs.select("source_file", F.array(*[_usable(f) for f in FEATURES]).alias("own"))
    cells = known.select("source_file", "own", F.posexplode("own").alias("feature", "value")).where("value is not null")
    others = range(len(FEATURES))
    counts = cells.groupBy("feature", "value").agg(*[F.count(F.col("own")[j]).alias(f"n{j}") for j in others])
    totals = running_totals(counts, ["feature", "value"], [f"n{j}" for j in others])
    ranks = totals.select("feature", "value", F.array(*[F.col(f"n{j}_before") + (F.col(f"n{j}") + 1) / 2 for j in others]).alias("ranks"))
    ranked = cells.select("source_file", "feature", "value").join(ranks, ["feature", "value"])
    cell = lambda i: F.max(F.when(F.col("feature") == i, F.struct("value", "ranks"))).alias(f"f{i}")
    wide = ranked.groupBy("source_file").agg(*[cell(i) for i in others])

    pairs = list(combinations(others, 2))
    both = [
        F.struct(
            F.lit(FEATURES[a]).alias("feature_a"), F.lit(FEATURES[b]).alias("feature_b"),
            F.col(f"f{a}.value").alias("x"), F.col(f"f{b}.value").alias("y"),
            F.col(f"f{a}.ranks")[b].alias("rank_x"), F.col(f"f{b}.ranks")[a].alias("rank_y"),
        )
        for a, b in pairs
    ]
    found = (
        wide.select(F.inline(F.array(*both)))
        .where("x is not null and y is not null")
        .groupBy("feature_a", "feature_b")
        .agg(
            F.count("*").alias("song_count"),
            ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"),
            _correlation("x", "y").alias("pearson"),
            _correlation("rank_x", "rank_y").alias("spearman"),
        )
    )
    names = songs.sparkSession.createDataFrame([(FEATURES[a], FEATURES[b]) for a, b in pairs], "feature_a string, feature_b string")
    return names.join(found, ["feature_a", "feature_b"], "left").select(
        "feature_a", "feature_b", F.coalesce("song_count", F.lit(0)).alias("song_count"),
        F.when(F.col("varied"), F.col("pearson")).alias("pearson"),
        F.when(F.col("varied"), F.col("spearman")).alias("spearman"),
    )
