"""Run one job from the command line and store its result.

    spark-submit -m tracklake.cli top_artists /data/tracks /out/top_artists
    python -m tracklake.cli --list

The result is written as Parquet (or CSV with ``--format csv``). The
session's ``spark.checkpoint.dir`` must name a folder every executor can
reach; jobs keep their intermediate results there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tracklake.jobs import bundles, dashboard, explore, exports, indicators, ingest, notebooks
from tracklake.plans.explore import ExploreParams
from tracklake.sinks.csv import write_csv

MODULES = (ingest, notebooks, dashboard, explore, exports, indicators, bundles)
HIDDEN = {"songs", "shared_songs", "explored", "read_sheet", "clean_sheet", "collect_dashboard",
          "decode_dataset", "decode_archives", "clean_indicator_file", "dashboard", "explore_tab", "row_counts"}


def jobs() -> dict:
    """Every job taking (spark, root) by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HIDDEN:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracklake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="dataset root holding the record tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--lo", type=int, help="explore jobs: first year")
    parser.add_argument("--hi", type=int, help="explore jobs: last year")
    parser.add_argument("--floor", type=float, default=0.0, help="explore jobs: minimum displayed score")
    parser.add_argument("--term", default="", help="explore jobs: search term (a regex unless --plain)")
    parser.add_argument("--plain", action="store_true", help="explore jobs: match the term literally")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root or not args.output:
        parser.error("give a known job, a dataset root and an output path")
    spark = SparkSession.builder.appName(f"tracklake-{args.job}").getOrCreate()
    fn = table[args.job]
    if "params" in inspect.signature(fn).parameters:
        params = ExploreParams(lo=args.lo, hi=args.hi, floor=args.floor, term=args.term, regex=not args.plain)
        result = fn(spark, args.root, params)
    else:
        result = fn(spark, args.root)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
