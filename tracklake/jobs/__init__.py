"""Runnable jobs: each takes a SparkSession and a dataset root.

A dataset root holds the record tables described in
:mod:`tracklake.sources.tables`. Every job returns a lazy DataFrame; jobs
that also write files put them in a fresh folder under the session's
shared ``spark.checkpoint.dir`` (or a target given by the caller).
"""
