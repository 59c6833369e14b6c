"""The command-line job runner."""

from __future__ import annotations

import os

from tests.conftest import dataset
from tracklake import cli


def test_runs_a_job(spark, tmp_out):
    target = os.path.join(tmp_out, "top")
    assert cli.main(["top_artists", dataset("sf0.001"), target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_runs_an_explore_job_with_filters(spark, tmp_out):
    from tracklake.jobs import explore
    from tracklake.plans.explore import ExploreParams

    root = dataset("sf0.001")
    target = os.path.join(tmp_out, "explored")
    assert cli.main(["explore_catalog", root, target, "--lo", "1990", "--hi", "2005", "--floor", "0.2"]) == 0
    want = explore.explore_catalog(spark, root, ExploreParams(lo=1990, hi=2005, floor=0.2)).count()
    assert spark.read.parquet(target).count() == want
