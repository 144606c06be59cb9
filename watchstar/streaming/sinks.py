"""Sources and exactly-once sinks shared by the streaming jobs.

Micro-batch outputs are written by ``foreachBatch`` into one folder per batch
id. A batch that is replayed after a failure finds its folder already committed
and writes nothing, so every batch lands exactly once; readers see the union of
committed batches (the ``batch_id`` partition column tells them apart).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from watchstar.sources.storage import finished_writes, write_once

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless the session chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder``, oldest file first; it may also be a single file."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder; as a pattern that matches only itself it may be a file too.
    path = folder.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``folder/batch_id=<id>`` unless already committed; return where they are."""
    return write_once(df, os.path.join(folder, f"batch_id={batch_id}"))


def _batch_id(path: str) -> int:
    return int(path.rpartition("batch_id=")[2].partition("/")[0])


def read_batches(spark: SparkSession, folder: str, schema: StructType, since: int = 0) -> DataFrame:
    """All committed batch outputs in ``folder`` from batch ``since`` on, with their ``batch_id``; empty if none yet."""
    with_batch = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    finished = [path for path in finished_writes(spark, os.path.join(folder, "batch_id=*")) if _batch_id(path) >= since]
    if not finished:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).option("basePath", folder).parquet(*finished)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent published row of each key (the one with the largest batch id)."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return changes.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank", "batch_id")


# Every so-many-th batch publishes all groups, not only the changed ones, so readers need nothing older.
WHOLE_EVERY = 20


def publish_changes(batch: DataFrame, folder: str, batch_id: int, keys: list[str]) -> None:
    """Write the groups that changed in a micro-batch; now and then, all groups as they are now."""
    if batch_id and batch_id % WHOLE_EVERY == 0:
        before = read_batches(batch.sparkSession, folder, batch.schema, since=batch_id - WHOLE_EVERY)
        before = before.where(F.col("batch_id") < batch_id)
        batch = latest_per_key(before.unionByName(batch.withColumn("batch_id", F.lit(batch_id))), keys)
    write_batch_once(batch, folder, batch_id)


def read_current(spark: SparkSession, folder: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Every group as last published by ``publish_changes``."""
    newest = max(map(_batch_id, finished_writes(spark, os.path.join(folder, "batch_id=*"))), default=0)
    return latest_per_key(read_batches(spark, folder, schema, since=newest - newest % WHOLE_EVERY), keys)
