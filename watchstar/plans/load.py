"""Bulk loads: view rows into a fresh fact table, or rows into any stored star table.

Incoming rows are checked against every row rule and against the stored
dimensions; accepted rows get new consecutive view ids (in the order of their
old ids) and are written with the declared fact schema, rejected rows go to a
quarantine with their reasons. With ``on_error='raise'`` nothing at all is
written when any row is rejected, as a transactional insert would behave.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.functions.text import sorted_names
from watchstar.operators.ids import assign_ids
from watchstar.operators.quality import FOREIGN_KEYS, TABLE_KEYS, enforce_constraints, with_missing_parents
from watchstar.sources.schemas import FACT_VIEW, STAR_SCHEMAS
from watchstar.sources.storage import fixed
from watchstar.sources.star import Star, read_star, table_path

# Columns a loaded view must have.
LOAD_REQUIRED = ("user_id", "title_id", "device_id", "date_id", "minutes_watched", "completed")
_ORDER = ["view_id", "user_id", "title_id", "device_id", "date_id", "minutes_watched", "completed", "rating", "submission_id"]


class RejectedRows(ValueError):
    """Raised when rows break a rule and the load was asked to write nothing then."""


@dataclass(frozen=True)
class LoadResult:
    loaded: DataFrame
    rejected: int


def check_incoming(rows: DataFrame, star: Star) -> DataFrame:
    """The incoming rows with ``reasons`` (sorted broken rules, empty when none)."""
    c = F.col
    flagged = with_missing_parents(rows, star)
    flags = [(f"not_null:{col}", c(col).isNull()) for col in LOAD_REQUIRED]
    flags += [
        ("minutes_non_negative", c("minutes_watched") < 0),
        ("completed_domain", ~c("completed").isin(0, 1)),
        ("rating_range", c("rating").isNotNull() & ~c("rating").between(1, 5)),
    ]
    flags += [(f"fk:{key}", c(f"missing_{key}")) for key in FOREIGN_KEYS]
    return flagged.withColumn("reasons", sorted_names(*flags)).drop(*[f"missing_{k}" for k in FOREIGN_KEYS])


def load_views(
    spark: SparkSession,
    rows: DataFrame,
    star: Star,
    target_dir: str,
    quarantine_dir: str,
    on_error: str = "quarantine",
) -> LoadResult:
    """Write accepted rows with new ids 1, 2, ... to ``target_dir``; rejects to ``quarantine_dir``."""
    checked = check_incoming(rows, star).withColumnRenamed("view_id", "old_view_id").withColumn("is_rejected", F.size("reasons") > 0)
    # Rejects are numbered last, so that one stored pass over the checked rows serves both writes.
    numbered = assign_ids(checked, "view_id", ["is_rejected", "old_view_id", *_ORDER[1:]])
    rejected = numbered.where("is_rejected").withColumn("view_id", F.col("old_view_id")).select(*rows.columns, "reasons")
    if on_error == "raise" and not rejected.isEmpty():
        raise RejectedRows("incoming view rows break a table rule; nothing was written")
    numbered.where("NOT is_rejected").select(*FACT_VIEW.fieldNames()).write.mode("errorifexists").parquet(target_dir)
    rejected.write.mode("errorifexists").parquet(quarantine_dir)
    return LoadResult(spark.read.schema(FACT_VIEW).parquet(target_dir), spark.read.parquet(quarantine_dir).count())


LOAD_VIEWS_SQL = """
WITH r AS (
  SELECT f.* FROM fact_view f
  WHERE f.user_id IS NOT NULL AND f.title_id IS NOT NULL AND f.device_id IS NOT NULL
    AND f.date_id IS NOT NULL AND f.minutes_watched IS NOT NULL AND f.completed IS NOT NULL
    AND f.minutes_watched >= 0 AND f.completed IN (0, 1)
    AND (f.rating IS NULL OR f.rating BETWEEN 1 AND 5)
    AND f.user_id IN (SELECT user_id FROM dim_user) AND f.title_id IN (SELECT title_id FROM dim_title)
    AND f.device_id IN (SELECT device_id FROM dim_device) AND f.date_id IN (SELECT date_id FROM dim_date)
)
SELECT CAST(row_number() OVER (ORDER BY view_id, user_id, title_id, device_id, date_id,
                                        minutes_watched, completed, rating, submission_id) AS BIGINT) AS view_id,
       user_id, title_id, device_id, date_id, minutes_watched, completed, rating, submission_id
FROM r
"""


def load_all_views(spark: SparkSession, star: Star, run_dir: str) -> DataFrame:
    """Reload every stored view row into ``run_dir/fact_view.parquet``; return the loaded rows."""
    result = load_views(
        spark,
        star.fact_view,
        star,
        os.path.join(run_dir, "fact_view.parquet"),
        os.path.join(run_dir, "quarantine"),
    )
    return result.loaded


def load_table(
    spark: SparkSession,
    star_dir: str,
    table: str,
    rows: DataFrame,
    on_error: str = "raise",
    quarantine_dir: str | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Bulk insert ``rows`` into ``star_dir/<table>``: check every rule, give new ids, append.

    Accepted rows get ids without gaps after the largest stored one, in the order of
    ``order_by`` (by default that of the table's columns); a key that rows bring is
    ignored. Rows are checked against the stored tables; with ``on_error='raise'``
    nothing is written if any row breaks a rule, with ``'quarantine'`` the rejects go
    to ``quarantine_dir``. Returns the appended rows, with any further columns they had.
    """
    if on_error == "quarantine" and quarantine_dir is None:
        raise ValueError("a quarantine needs a folder: pass quarantine_dir")
    star = read_star(spark, star_dir)
    columns, key = STAR_SCHEMAS[table].fieldNames(), TABLE_KEYS[table]
    accepted, rejected = enforce_constraints(star, table, rows.drop(key), on_error, new_keys=True)
    if quarantine_dir is not None:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
    top = getattr(star, table).agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    accepted = fixed(assign_ids(accepted, key, order_by or [c for c in columns if c != key], start_after=top))
    accepted.select(*columns).write.mode("append").parquet(table_path(star_dir, table))
    return accepted


def load_incoming(spark: SparkSession, star_dir: str, incoming: dict[str, DataFrame], quarantine_dir: str) -> DataFrame:
    """Load the batches of ``incoming`` (row_id and the columns of each star table) into ``star_dir``.

    Every batch is checked against the star as stored before any of them: views go
    first, so they cannot refer to rows that are only arriving. Rejects go to
    ``quarantine_dir/<table>``. Returns table_name, row_id, new_id of the loaded rows.
    """
    loaded = []
    for table in sorted(incoming, key=lambda name: name != "fact_view"):
        folder = os.path.join(quarantine_dir, table)
        rows = load_table(spark, star_dir, table, incoming[table], "quarantine", folder, order_by=["row_id"])
        loaded.append(rows.select(F.lit(table).alias("table_name"), "row_id", F.col(TABLE_KEYS[table]).alias("new_id")))
    return reduce(DataFrame.unionByName, loaded)
