"""Running incremental jobs with Structured Streaming, exactly once.

Design shared by the streaming jobs:

* Sources are file streams over a folder (``maxFilesPerTrigger`` bounds each
  micro-batch); Spark's offset log records which files every batch read, so
  a restart neither re-reads nor skips a file.
* Keyed results are streaming aggregations in ``update`` mode.  Spark keeps
  the per-key state in its checkpointed state store; every micro-batch emits
  the keys it changed, and ``foreachBatch`` writes them to
  ``<table>/batch_id=<n>``, overwriting that folder if the batch is replayed
  after a failure.  The current table is, per key, the row of its latest batch.
* Append-only outputs use the file sink, whose metadata log makes the written
  files exactly-once.

Checkpoints and tables live under folders the caller names, by default new
folders below the session's ``spark.checkpoint.dir`` (shared storage on a
cluster).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.session import scratch_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"
BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 1000  # new files taken at a time, so that a long backlog is worked off in steps


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider was chosen.

    The default provider holds all state in executor memory; keyed state here
    grows with the number of keys (movies, days, user-movie pairs), so it
    must be able to spill.  The provider of an existing checkpoint is kept.
    """
    current = spark.conf.get(_PROVIDER_KEY, None) or ""
    if current == "" or current.endswith(_DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = FILES_PER_BATCH, fmt: str = "parquet"
) -> DataFrame:
    """A file stream with a declared schema over ``path``.

    ``path`` may be a folder that receives new files, or one file, which is
    then streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _split_file_path(spark, path, fmt, schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder)


def _split_file_path(spark: SparkSession, path: str, fmt: str, schema) -> tuple[str, str | None]:
    clean = path.rstrip("/")
    files = spark.read.schema(schema).format(fmt).load(clean).inputFiles()
    is_file = len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1])
    if is_file:
        folder, _, name = clean.rpartition("/")
        return folder or "/", name
    return clean, None


def query_name(name: str) -> str:
    """A name unique among active queries, so several runs of one job can share a session."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_batches(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer storing each batch's changed rows under its own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")

    return write


def run_keyed_aggregation(
    aggregated: DataFrame,
    table_path: str,
    checkpoint_path: str,
    name: str,
) -> None:
    """Run an update-mode streaming aggregation over all available input into a keyed table."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert_batches(table_path))
        .trigger(availableNow=True)
        .queryName(query_name(name))
        .start()
    )
    run_available(query)


def current_table(spark: SparkSession, table_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The keyed table's current rows: for each key, the row written by its latest batch.

    A partially aggregated ``max_by`` per key, so a key updated in many
    batches costs one buffered row per task.
    """
    log = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table_path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def job_paths(spark: SparkSession, name: str, base: str | None = None) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a job: under ``base`` when given, else a new scratch folder."""
    root = base.rstrip("/") if base else scratch_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"
