"""Session helpers: where durable scratch data lives.

Jobs that must cut lineage or keep streaming state write under the folder the
session names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, object store); it is never replaced by a machine-local
temporary folder there.  Only a ``local[...]`` session without the setting
gets a fresh temporary folder, which is what tests and notebooks use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up on first use."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that store intermediate tables or keep streaming state"
            )
        root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", None)
    if master is None:
        try:
            master = spark.sparkContext.master
        except Exception:
            return False
    return master.startswith("local")


def parallelism(spark: SparkSession, default: int = 8) -> int:
    """The session's default parallelism (task slots), for operators that choose a partition count."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        value = spark.conf.get("spark.default.parallelism", None)
        return max(1, int(value)) if value else default


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the re-read table.

    Used where a plan holds a step that must be seen identically by several
    consumers (a range-partitioned sort samples its bounds; model fitting
    reads its input many times) and to cut long lineages.  One pass writes the
    data; every consumer then reads the stored columns, and a lost executor
    re-reads files instead of recomputing the upstream joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
