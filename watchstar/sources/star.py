"""Reading and writing the star tables.

A star folder holds one Parquet table per name: ``<folder>/<table>.parquet``
(a single file or a folder of part files, both read the same way). Every scan
declares its schema, so column pruning and filter pushdown reach the Parquet
reader and no inference job runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from watchstar.sources.schemas import ALL_SCHEMAS, STAR_SCHEMAS, SUBMISSIONS

STAR_TABLES = ("fact_view", "dim_user", "dim_title", "dim_device", "dim_date")


@dataclass(frozen=True)
class Star:
    """The five star tables as lazy DataFrames: one fact and four dimensions."""

    fact_view: DataFrame
    dim_user: DataFrame
    dim_title: DataFrame
    dim_device: DataFrame
    dim_date: DataFrame

    def replace(self, **tables: DataFrame) -> "Star":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Star(**current)

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to ``spark.sql`` under their names."""
        for name in STAR_TABLES:
            getattr(self, name).createOrReplaceTempView(prefix + name)


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table of a star folder with its declared schema."""
    declared = schema if schema is not None else ALL_SCHEMAS[table]
    return spark.read.schema(declared).parquet(table_path(folder, table))


def read_star(spark: SparkSession, folder: str) -> Star:
    """The five star tables of ``folder``; each file listing is taken once, here."""
    return Star(**{name: read_table(spark, folder, name, STAR_SCHEMAS[name]) for name in STAR_TABLES})


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw entry-form submissions, answers kept as received text."""
    return read_table(spark, folder, "submissions", SUBMISSIONS)


def read_incoming(spark: SparkSession, folder: str, table: str, name: str) -> DataFrame:
    """The rows of ``folder/<name>`` offered to the star table ``table``: row_id and its columns.

    They come from no entry form, so their submission_id is NULL.
    """
    columns = [field for field in STAR_SCHEMAS[table] if field.name != "submission_id"]
    rows = read_table(spark, folder, name, StructType([StructField("row_id", LongType()), *columns]))
    if "submission_id" in STAR_SCHEMAS[table].names:
        rows = rows.withColumn("submission_id", F.lit(None).cast("bigint"))
    return rows


def write_table(df: DataFrame, folder: str, table: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as ``<folder>/<table>.parquet`` and return the path."""
    path = table_path(folder, table)
    df.write.mode(mode).parquet(path)
    return path


def create_star(spark: SparkSession, folder: str, overwrite: bool = False) -> Star:
    """Five empty typed tables in ``folder``; ``overwrite=True`` drops existing ones first."""
    mode = "overwrite" if overwrite else "errorifexists"
    for name in STAR_TABLES:
        write_table(spark.createDataFrame([], STAR_SCHEMAS[name]), folder, name, mode)
    return read_star(spark, folder)
