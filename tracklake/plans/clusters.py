"""Songs sorted into kinds of sound: k-means over tempo, duration and loudness."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.plans.songs import AUDIO

SAMPLE = 10_000  # songs that the first centres are chosen from, at most (about); all songs move them afterwards
TOLERANCE = 1.01  # how much nearer another centre may be, at most
MOST_PASSES = 500


def squared_distances(centres: np.ndarray) -> list[Column]:
    """The squared distance of a song from each centre."""
    return [sum(((F.col(c) - float(v)) * (F.col(c) - float(v)) for c, v in zip(AUDIO, centre, strict=True)), F.lit(0.0)) for centre in centres]


def nearest_centre(centres: np.ndarray) -> Column:
    """The number of the nearest centre, of equally near ones the smallest."""
    near = [F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(squared_distances(centres))]
    return F.array_min(F.array(*near))["i"]


def first_centres(songs: DataFrame, k: int) -> np.ndarray:
    """Centres that start from ``k`` different songs far apart, or from all different songs if there are fewer.

    Each is the song of a sample farthest from those before it. If the sample has too
    few different songs, the rest come from all songs in the same way. The centres then
    settle on the sample, which saves passes over all songs.
    """
    total = songs.count()
    points = songs.select(*AUDIO).sample(min(1.0, SAMPLE / max(total, 1)), 5).toPandas().to_numpy(float)
    centres = [np.zeros(len(AUDIO))]  # the mean of all songs, which only finds the first
    while len(centres) <= k:
        known = centres[1:] or centres
        apart = np.min([((points - c) ** 2).sum(axis=1) for c in known], axis=0)
        if len(points) and (len(centres) == 1 or apart.max() > 0):
            centres.append(points[apart.argmax()])
            continue
        farthest = F.array_min(F.array(*squared_distances(np.array(known))))
        row = songs.agg(F.max(F.struct(farthest.alias("d"), *AUDIO)).alias("far")).first().far
        if row is None or (len(centres) > 1 and row.d == 0):
            break
        centres.append(np.array(row[1:]))
    found = np.array(centres[1:])
    for _ in range(MOST_PASSES if len(found) and len(points) else 0):
        own = np.array([((points - c) ** 2).sum(axis=1) for c in found]).argmin(axis=0)
        moved = np.array([points[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(found)])
        if np.allclose(moved, found, rtol=0, atol=1e-9):
            break
        found = moved
    return found


def find_centres(songs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(before, centres, sizes): songs nearest to ``before[i]`` have the mean ``centres[i]``, and hardly any is nearer to another mean.

    Every pass is one aggregate over all songs that returns a row for each centre.
    """
    before = first_centres(songs, k)
    centres, worst, sizes = before, np.inf, np.zeros(len(before))
    for _ in range(MOST_PASSES if len(before) else 0):
        rows = songs.groupBy(nearest_centre(before).alias("i")).agg(*[F.avg(c) for c in AUDIO], F.count("*")).collect()
        centres, sizes = before.copy(), np.zeros(len(before), np.int64)
        for row in rows:
            centres[row[0]], sizes[row[0]] = row[1:4], row[4]
        distances = squared_distances(centres)
        own = F.element_at(F.array(*distances), nearest_centre(before) + 1)
        least = F.array_min(F.array(*distances))
        farthest = F.max(F.struct(least.alias("d"), *AUDIO))
        row = songs.agg(F.max(F.when(own > least, F.when(least > 0, own / least).otherwise(np.inf)).otherwise(1.0)), farthest).first()
        worst = row[0]
        if (sizes == 0).any():  # a centre that lost all its songs starts again at the song farthest from all
            centres[np.flatnonzero(sizes == 0)[0]] = row[1][1:]
        elif worst <= TOLERANCE**2:
            return before, centres, sizes
        before = centres
    if len(before):
        raise RuntimeError(f"the centres still move after {MOST_PASSES} passes")
    return before, centres, sizes


def cluster_songs(songs: DataFrame, before: np.ndarray, centres: np.ndarray) -> DataFrame:
    """Each song's cluster and its distance from that cluster's centre, by the result of :func:`find_centres`."""
    if not len(centres):
        return songs.select("source_file", "song_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    rows = songs.withColumn("cluster", nearest_centre(before))
    distance = F.sqrt(F.element_at(F.array(*squared_distances(centres)), F.col("cluster") + 1))
    return rows.select("source_file", "song_id", "cluster", distance.alias("distance"))
