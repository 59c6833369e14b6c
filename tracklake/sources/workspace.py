"""Locations for checkpoints and job outputs in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is also made the SparkContext's checkpoint folder if none is set yet,
    so ``DataFrame.checkpoint()`` writes there. Raises when unset: results
    that must survive lost executors cannot go to a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tracklake/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
