"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Two texts link when their sets of distinct five-word shingles have a similarity of
``SHARE`` or more. Equal sets are one set from the start. Then:

1. Each set lists a quarter of its shingles, those that come first in an order that
   puts common ones last. Any two sets that link have one of these in common.
2. Each set is compared with the set that leads most others to where it is listed, its
   cell's centre. This already joins most copies of a text.
3. Each cell's sets are indexed by an R-tree over count vectors (shingles by hashed
   group), which bounds how much two sets can share. Sets that did not join their own
   centre, and sets listed beside a set of another cell, are looked up there. What the
   tree leaves is compared exactly on the spot, and classes of sets merge as links are
   found, so that each link given joins two classes.

No step emits all pairs of a group or gathers one in memory: copies that are joined
already are passed over, and large cells are split into trees of a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.components import connected_components, stored
from tracklake.llm.count_tree import GROUPS, SetTree, VectorTree, pack_vector
from tracklake.llm.shingles import shingle_hashes
from tracklake.llm.words import small_batches

SHARE = 0.75
TREE_SHINGLES = 1 << 22  # of all sets in one tree, about; a small set counts as one of GROUPS
SOME = 4  # one in so many listed shingles helps to choose centres, but all of small sets
SMALL = 128  # shingles of a small set
COMMON = 1 << 21  # a shingle is common if it makes up more than one in so many of all
BROADCAST_ROWS = 1_000_000  # ids sent to every task at most; larger tables are shuffled


def with_small(rows: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """A join that sends ``small``, a stored table, to all tasks only if it has few rows."""
    return rows.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, key, how)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Places, of ``COMMON`` x 4, of the shingles that occur most, commonest last.

    Each task counts all its shingles by a hash and reports the counts that stand out;
    there can be no more than 4 x ``COMMON`` of these, whatever the input's size.
    """
    size = 4 * COMMON

    def run(batches):
        total = np.zeros(size, np.uint32)
        for batch in small_batches(batches):
            places, n = np.unique(shingle_hashes(batch.column(0))[0] % np.uint64(size), return_counts=True)
            total[places.astype(np.int64)] += n.astype(np.uint32)
        found = np.flatnonzero(total > max(4, total.sum() / (2 * COMMON)))
        n = np.append(total[found], total.sum()).astype(np.int64)
        yield pa.record_batch([pa.array(np.append(found, -1)), pa.array(n)], ["place", "n"])

    counts = stored(texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")), "common-shingles")
    total = counts.filter("place = -1").first()
    common = counts.filter((F.col("place") >= 0) & (F.col("n") > (total.n if total else 0) / COMMON))
    return common.orderBy("n", "place").select("place").toPandas()["place"].to_numpy(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit name of a set given by its sorted hashes."""
    return int((shingles * (shingles | np.uint64(1))).sum().view(np.int64))


def describe(docs: DataFrame, key: str) -> DataFrame:
    """(key, node, n_shingles) of each row; ``node`` names the set, and is NULL for an empty one."""

    def run(batches):
        for batch in small_batches(batches):
            hashes, bounds = shingle_hashes(batch.column(1))
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            nodes, sizes = [set_hash(own) if len(own) else None for own in sets], [len(own) for own in sets]
            yield pa.record_batch([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())], [key, "node", "n_shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, node long, n_shingles long")


def describe_listed(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(shingle, place, node): the shingles that each set lists, to meet others by.

    ``place`` is the set's size times 2^32 plus the shingle's place in the set's order.
    Equal sets of a task list their shingles once. What changes from row to row stands
    together, at the front, so that shuffled rows compress well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        rank = np.zeros(4 * COMMON, np.int32)
        rank[shared.value] = np.arange(1, len(shared.value) + 1)
        seen: set[int] = set()
        for batch in small_batches(batches):
            hashes, bounds = shingle_hashes(batch.column(0))
            listed, nodes, places = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.unique(hashes[start:end])
                if not len(own) or (node := set_hash(own)) in seen:
                    continue
                seen.add(node)
                most = len(own) - -(-len(own) * 3 // 4) + 1  # of SHARE x len(own), rounded up
                order = np.argsort(rank[(own % np.uint64(4 * COMMON)).astype(np.int64)], kind="stable")[:most]
                listed.append(own[order])
                nodes.append((node, len(order)))
                places.append((len(own) << 32) + np.arange(len(order)))
            names, times = np.array(nodes, np.int64).reshape(-1, 2).T
            columns = (np.concatenate(listed).view(np.int64), np.concatenate(places), np.repeat(names, times))
            yield pa.record_batch([*map(pa.array, columns)], ["shingle", "place", "node"])

    return docs.select("text").mapInArrow(run, "shingle long, place long, node long")


def meetings(rows: DataFrame) -> DataFrame:
    """(shingle, node, place): the given rows whose shingle several sets list."""
    rows = rows.repartition("shingle").sortWithinPartitions("shingle", "node")

    def run(batches):
        last, met = np.zeros((3, 0), np.int64), False  # the row before, and whether it met an earlier one
        for batch in batches:
            new = np.array([batch.column(name).to_numpy() for name in ("shingle", "node", "place")])
            both = np.concatenate([last, new], axis=1)
            both = both[:, np.append(True, (both[:2, 1:] != both[:2, :-1]).any(axis=0))]
            same = both[0, 1:] == both[0, :-1]
            keep = np.append(met, same) | np.append(same, False)
            last, met = both[:, -1:], bool(keep[-1])
            yield pa.record_batch([pa.array(c[:-1][keep[:-1]]) for c in both], ["shingle", "node", "place"])
        if met:
            yield pa.record_batch([pa.array(c) for c in last], ["shingle", "node", "place"])

    return rows.mapInArrow(run, "shingle long, node long, place long")


def linked(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is ``SHARE`` or more.

    ``firsts`` has a document (key) and the size of each node; only sets of these
    documents are made, and only where both sizes allow the similarity. ``pairs`` is stored.
    """
    size_of = lambda side: firsts.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"))
    sized = with_small(size_of("a"), pairs, "a").join(size_of("b"), "b")
    pairs = stored(sized.filter(F.least("size_a", "size_b") >= SHARE * F.greatest("size_a", "size_b")).select("a", "b"), "pairs")
    side = lambda own: pairs.select(F.col(own).alias("node"), *(F.lit(own == c).alias(f"is_{c}") for c in "ab"))
    nodes = side("a").union(side("b")).groupBy("node").agg(F.max("is_a").alias("is_a"), F.max("is_b").alias("is_b"))
    wanted = stored(firsts.drop("size").join(nodes, "node"), "compared")

    def run(batches):
        for batch in small_batches(batches):
            hashes, bounds = shingle_hashes(batch.column(1))
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column(0), pa.array(sets, pa.list_(pa.int64())), *batch.columns[2:]]
            yield pa.record_batch(columns, ["node", "shingles", "is_a", "is_b"])

    sets = with_small(docs, wanted, key).select("node", "text", "is_a", "is_b")
    sets = sets.mapInArrow(run, "node long, shingles array<long>, is_a boolean, is_b boolean")
    sets = stored(sets, "shingle-sets")
    of = lambda side: sets.filter(f"is_{side}").select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    enough = 100 * both >= round(100 * SHARE) * (F.size("of_a") + F.size("of_b") - both)
    return with_small(of("a"), pairs, "a").join(of("b"), "b").filter(enough).select("a", "b")


def centres(listed: DataFrame) -> DataFrame:
    """(node, cell): the set that each set is compared with first, from rows (shingle, node, place).

    Of the sets that list a shingle, the one that meets most others leads; a set follows
    the leader of most of its shingles, of more than one if it has many. A text that
    others were copied from leads them.
    """
    listed = listed.select("shingle", "node", (F.shiftright("place", 32) < SMALL).alias("small"))
    some = stored(listed.filter((F.pmod(F.xxhash64("shingle"), F.lit(SOME)) == 0) | F.col("small")), "some-meetings")
    met = some.groupBy("shingle").agg(F.count("*").alias("n"))
    ranks = some.join(met, "shingle").groupBy("node").agg(F.sum("n").alias("met"), (F.first("small") & (F.count("*") <= SOME)).alias("few"))
    ranked = stored(some.join(ranks, "node"), "ranked")
    leaders = ranked.groupBy("shingle").agg(F.max_by("node", F.struct("met", "node")).alias("cell"))
    ways = ranked.join(leaders, "shingle").filter("node != cell").groupBy("node", "cell").agg(F.count("*").alias("n"), F.first("few").alias("few"))
    return ways.filter("n > 1 or few").groupBy("node").agg(F.max_by("cell", F.struct("n", "cell")).alias("cell"))


def visits(listed: DataFrame, cells: DataFrame) -> DataFrame:
    """(node, cell): sets to look up in other cells than their own.

    Where sets of several cells list the same shingle, those of the smaller cell visit
    the larger one, unless their sizes or the shingle's places rule out that they link.
    ``cells`` has (node, cell, size) of sets that are not alone.
    """
    rows = with_small(listed, cells, "node", "left")
    rows = rows.select("shingle", F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("cell", "node").alias("cell"), "node", "place")
    rows = rows.repartition("shingle").sortWithinPartitions("shingle", F.desc("size"), F.desc("cell"))
    needed = SHARE / (1 + SHARE)  # share of the sum of both sizes that two sets must have in common

    def run(batches):
        shingle, heads = None, []  # cells so far that list the shingle: name, least size, most room
        for batch in batches:
            found = []
            shingles, _, cells, nodes, places = (c.to_numpy() for c in batch.columns)
            sizes, places = places >> 32, places & 0xFFFFFFFF
            for now, cell, node, size, place in zip(*(x.tolist() for x in (shingles, cells, nodes, sizes, places)), strict=True):
                if now != shingle:
                    shingle, heads = now, []
                # at the first shingle that two sets have in common, what follows must suffice in both
                room = size - place - needed * size + 1e-6
                found += [(node, other) for other, least, most in heads if other != cell and needed * least <= room and needed * size <= most]
                if heads and heads[-1][0] == cell:
                    heads[-1] = (cell, min(heads[-1][1], size), max(heads[-1][2], room))
                else:
                    heads.append((cell, size, room))
            found = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["node", "cell"])

    return rows.mapInArrow(run, "node long, cell long").distinct()


def destinations(listed: DataFrame, cells: DataFrame, joined: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """(key, node, class, to): the sets that take part in a search, and the trees that each is sent to.

    ``to`` has (cell, tree, visits): one tree of its own cell that holds the set, and all
    trees of each cell that it is looked up in.
    """
    classes = joined.select("node", F.col("component").alias("class"))
    of_centre = classes.select(F.col("node").alias("cell"), F.col("class").alias("centre_class"))
    shingles = with_small(firsts.select("node", F.col("size").alias("shingles")), cells, "node")
    sizes = stored(shingles.groupBy("cell").agg(F.sum(F.greatest("shingles", F.lit(GROUPS))).alias("size")), "cell-sizes")
    cells = stored(cells.join(sizes, "cell"), "cells")
    strangers = with_small(with_small(cells, classes, "node", "left"), of_centre, "cell", "left")
    strangers = strangers.filter(F.coalesce("class", "node") != F.coalesce("centre_class", "cell"))
    guests = with_small(visits(listed, cells).union(strangers.select("node", "cell")).distinct(), sizes, "cell", "left")
    guests = stored(guests.select("node", "cell", F.coalesce("size", F.lit(1)).alias("size")), "visits")
    visited = stored(guests.select("cell", "size").distinct(), "visited-cells")
    homes = with_small(cells.select("node", "cell"), visited, "cell").select("node", "cell", "size")
    alone = visited.join(cells.select(F.col("node").alias("cell")), "cell", "left_anti").select(F.col("cell").alias("node"), "cell", "size")
    homes = homes.union(alone)
    trees = F.ceil(F.col("size") / TREE_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("node"), trees).cast("int")
    held = homes.select("node", F.struct("cell", own.alias("tree"), F.lit(0).alias("visits")).alias("to"))
    sent = guests.select("node", "cell", F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
    sent = sent.select("node", F.struct("cell", "tree", F.lit(1).alias("visits")).alias("to"))
    to = held.union(sent).groupBy("node").agg(F.collect_list("to").alias("to"))
    named = with_small(to, classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    return stored(firsts.select(key, "node").join(named, "node").select(key, "node", "class", "to"), "destinations")


def in_trees(docs: DataFrame, placed: DataFrame, key: str, packed: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(cell, tree, visits, node, class, packed): the sets of ``placed`` in the trees they are sent to, sorted by tree."""

    def run(batches):
        for batch in small_batches(batches):
            hashes, bounds = shingle_hashes(batch.column(3))
            sets = [packed(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sets, pa.binary())], ["node", "class", "to", "packed"])

    texts = with_small(docs, placed, key).select("node", "class", "to", "text")
    sets = texts.mapInArrow(run, "node long, class long, to array<struct<cell: long, tree: int, visits: int>>, packed binary")
    rows = sets.select(F.explode("to").alias("to"), "node", "class", "packed").select("to.*", "node", "class", "packed")
    return rows.repartition("cell", "tree").sortWithinPartitions("cell", "tree", "visits")


def look_up(docs: DataFrame, placed: DataFrame, key: str) -> DataFrame:
    """Links (a, b) between sets looked up in trees and the sets there; each joins two classes of sets of the tree.

    The trees are first searched by count vectors alone. Whole sets are then sent only
    where these leave a candidate.
    """
    columns = ["cell", "tree", "visits", "node"]

    def candidates(batches):
        place, tree = None, None
        for batch in small_batches(batches):
            found = []
            for *now, visits, node, of, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != place:
                    place, tree = now, VectorTree(SHARE)
                if not visits:
                    tree.add(node, packed, of)
                elif tree.has_near(packed, of):
                    found.append((*now, 1, node))
                    found += [(*now, 0, other) for other in tree.newly_met()]
            cell, number, visits, node = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(cell), pa.array(number, pa.int32()), pa.array(visits, pa.int32()), pa.array(node)], columns)

    def links(batches):
        place, tree = None, None
        for batch in small_batches(batches):
            found = []
            for *now, visits, node, of, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != place:
                    place, tree = now, SetTree(SHARE)
                own = np.frombuffer(packed, np.uint64)
                if visits:
                    found += [(node, other) for other in tree.link(own, of)]
                else:
                    tree.add(node, own, of)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    left = in_trees(docs, placed, key, pack_vector).mapInArrow(candidates, "cell long, tree int, visits int, node long")
    to = left.groupBy("node").agg(F.collect_list(F.struct("cell", "tree", "visits")).alias("to"))
    left = stored(to.join(placed.drop("to"), "node").select(key, "node", "class", "to"), "candidates")
    return in_trees(docs, left, key, np.ndarray.tobytes).mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) of each row of ``docs``.

    ``component_id`` is the smallest key that links lead to, itself included. A text
    that is NULL or has no words links with nothing. Other columns are not read.
    """
    docs = docs.select(key, F.col("text").cast("string"))
    common = common_shingles(docs.select("text"))
    described = stored(describe(docs, key), "described")
    firsts = described.filter("node is not null").groupBy("node").agg(F.min(key).alias(key), F.first("n_shingles").alias("size"))
    firsts = stored(firsts, "sets")
    listed = stored(meetings(describe_listed(docs, common)), "meetings")
    cells = stored(centres(listed), "centres")
    links = stored(linked(cells.select(F.col("node").alias("a"), F.col("cell").alias("b")), docs, firsts, key), "links")
    joined = stored(connected_components(links), "joined")
    more = look_up(docs, destinations(listed, cells, joined, firsts, key), key)
    known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = stored(connected_components(known.union(more)), "components")
    rows = described.select(key, "n_shingles", "node").join(groups, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    least = rows.filter("node is not null").groupBy("component").agg(F.min(key).alias("component_id"))
    return rows.join(least, "component", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Ids may be NULL or repeated: a NULL counts as the largest id, and of several rows with
    the smallest one a single row stays.
    """
    own = "row_key"
    while own in docs.columns:
        own += "_"
    rows = stored(docs.withColumn(own, F.monotonically_increasing_id()), "rows")
    groups = stored(near_duplicate_groups(rows, own), "groups").join(rows.select(own, "doc_id"), own)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", own))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first")[own].alias(own))
    return rows.join(kept, own, "left_semi").select(*docs.columns)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(tables.read(spark, root, "documents"))
