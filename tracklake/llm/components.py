"""Connected components of a graph given by its links."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sources.workspace import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read again, which cuts their lineage."""
    rows.write.parquet(at := scratch_path(rows.sparkSession, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(at)


def onto_smaller(links: DataFrame) -> DataFrame:
    """Each link (a, b) ends at the smallest neighbour of b, if that is smaller than b."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"), F.col("least").isNotNull().alias("changed"))


def onto_smallest(links: DataFrame) -> DataFrame:
    """Of each node's smaller neighbours, all but the smallest are linked to that one instead of the node."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    other = F.col("b") != F.col("least")
    return links.join(least, "a").select(F.when(other, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"), other.alias("changed"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links are rewired until each node hangs on the smallest of its component: in turn,
    a node's larger neighbours, and then its smaller ones, are linked to the smallest
    neighbour. That takes a number of rounds logarithmic in the number of nodes. Each
    step turns one link into one link and is a query of a single join, since the driver
    keeps the plan and the metrics of all tasks of a query while it runs.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    steps, unchanged = cycle([onto_smaller, onto_smallest]), 0
    while unchanged < 2:
        links = stored(next(steps)(links), "links")
        unchanged = 0 if links.agg(F.max("changed")).first()[0] else unchanged + 1
    ends = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")), F.struct(F.col("b").alias("node"), F.col("b").alias("component")))
    return links.select(F.explode(ends).alias("end")).select("end.*").distinct()
