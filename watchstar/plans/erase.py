"""Erasing accounts on request: new star tables without them, their views and their raw submissions."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.functions.text import parse_ascii_int, strip_text
from watchstar.operators.joins import HotKeys, dimension_join, with_spread
from watchstar.sources.star import Star, write_table
from watchstar.sources.storage import fixed


def _split(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is one of ``keys``, and all others; rows without a key are among the others."""
    hot, spread = HotKeys(rows, [key]), with_spread(rows)
    parts = (dimension_join(spread, keys, key, how, hot) for how in ("left_semi", "left_anti"))
    found, others = (part.select(*rows.columns) for part in parts)
    return found, others


def erase_accounts(spark: SparkSession, star: Star, submissions: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Write ``dim_user``, ``fact_view`` and ``submissions`` to ``folder`` without the accounts of ``requests`` (user_id).

    A submission goes, with all its deliveries, if an erased account or view came from it or if any of its
    deliveries answers with an erased account. All other rows stay as they are, copies included. Requests for
    accounts that are not stored still remove views and submissions that name them; repeated and NULL requests
    change nothing.

    Returns table_name, id, row_count: the stored rows erased under each user_id, view_id and submission_id. The
    report is stored in ``folder`` too.
    """
    asked = fixed(requests.select("user_id").where("user_id IS NOT NULL").distinct())
    users, other_users = _split(star.dim_user, asked, "user_id")
    views, other_views = _split(star.fact_view, asked, "user_id")

    answers = submissions.select("submission_id", parse_ascii_int(strip_text(F.col("user_id"))).alias("user_id"))
    answered, _ = _split(answers.where("user_id IS NOT NULL"), asked, "user_id")
    sources = [rows.select("submission_id") for rows in (users, views, answered)]
    theirs = fixed(reduce(DataFrame.union, sources).where("submission_id IS NOT NULL").distinct())
    deliveries, other_submissions = _split(submissions, theirs, "submission_id")

    for table, others in (("dim_user", other_users), ("fact_view", other_views), ("submissions", other_submissions)):
        write_table(others, folder, table)
    erased = (("dim_user", users, "user_id"), ("fact_view", views, "view_id"), ("submissions", deliveries, "submission_id"))
    counts = [
        rows.groupBy(F.lit(table).alias("table_name"), F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
        for table, rows, key in erased
    ]
    report = os.path.join(folder, "erased")
    reduce(DataFrame.union, counts).write.parquet(report)
    return spark.read.parquet(report)
