"""Checks on the rhythm series of tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.plans.records import first_rows
from tracklake.sources.tables import TrackTables


def beat_tempo_check(tables: TrackTables) -> DataFrame:
    """Each track's stated tempo beside the tempo that its beats imply.

    A ratio near 2 tells of a doubled tempo, one near 0.5 of a halved one. The series
    are reduced to their median interval before the join, so no arrays are shuffled.
    """
    beats = F.col("beats_start")
    gaps = F.zip_with(beats, F.slice(beats, F.lit(2), F.size(beats)), lambda own, following: following - own)
    gaps = F.sort_array(F.filter(gaps, lambda gap: (gap > 0) & (gap < float("inf"))))
    rows = first_rows(tables.rhythm).select("source_file", F.size(beats).alias("beat_count"), gaps.alias("gaps"))
    middle = lambda at: F.get("gaps", F.floor(at / 2).cast("int"))
    median = (middle(F.greatest(F.size("gaps") - 1, F.lit(0))) + middle(F.size("gaps"))) / 2
    implied = rows.select("source_file", "beat_count", (60 / median).alias("beat_tempo"))
    tempo = F.col("tempo")
    stated = first_rows(tables.analysis).select("source_file", F.when((tempo > 0) & ~F.isnan(tempo), tempo).alias("stated_tempo"))
    return implied.join(stated, "source_file").select(
        "source_file", "beat_count", "beat_tempo", "stated_tempo", (F.col("stated_tempo") / F.col("beat_tempo")).alias("tempo_ratio")
    )
