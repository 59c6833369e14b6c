"""Connected components on small made-up graphs."""

from __future__ import annotations

import random

from tracklake.llm.components import connected_components


def brute_force(links):
    least = {node: node for link in links for node in link if link[0] != link[1]}
    while True:
        before = dict(least)
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components(spark):
    rng = random.Random(4)
    chain = [(n, n + 1) for n in range(1000, 1100)]
    star = [(2000, n) for n in range(2001, 2100)] + [(1999, 2050)]
    some = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links = chain + star + some + some[:50] + [(b, a) for a, b in some[:20]] + [(5000, 5000)]
    rng.shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute_force(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_take_few_tasks(spark):
    """Each task costs the driver memory for its metrics."""
    links = spark.createDataFrame([(n, n + 1) for n in range(64)], "a long, b long")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    context = spark.sparkContext
    try:
        for key, value in zip(old, ("20", "false", "-1"), strict=True):
            spark.conf.set(key, value)
        context.setJobGroup("components", "")
        assert {r.component for r in connected_components(links).collect()} == {0}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in old.items():
            spark.conf.set(key, value)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("components") for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s)))
    assert tasks < 600
