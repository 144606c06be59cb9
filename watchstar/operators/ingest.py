"""Turning validated submissions into new star rows: accounts, calendar days, views.

A submission is *new* when no stored view carries its submission id, and *valid*
when reference resolution leaves it without errors. The functions here only
compute rows; ``watchstar.plans.ingest`` materialises and appends them in an
order that keeps the star consistent if a run stops halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.functions.calendar import calendar_columns, date_key
from watchstar.operators.ids import IdRanges, assign_ids, within
from watchstar.sources.star import Star


def _ingested_ids(table: DataFrame, ids: IdRanges | None = None) -> DataFrame:
    stored = table.where(F.col("submission_id").isNotNull())
    if ids is not None:
        stored = stored.where(within("submission_id", ids))
    return stored.select("submission_id").distinct()


def valid_new(resolved: DataFrame, star: Star, ids: IdRanges | None = None) -> DataFrame:
    """Resolved submissions with no errors whose id no stored view carries."""
    valid = resolved.where(F.size("errors") == 0)
    return valid.join(_ingested_ids(star.fact_view, ids), "submission_id", "left_anti")


def register_users(resolved: DataFrame, star: Star, ids: IdRanges | None = None) -> DataFrame:
    """New dim_user rows for valid sign-ups not yet registered by an earlier run.

    Ids continue from the largest stored user id, in submission id order. Names
    are never matched: two sign-ups with one name are two accounts.
    """
    signups = (
        resolved.where(F.col("is_signup") & (F.size("errors") == 0))
        .join(_ingested_ids(star.fact_view, ids), "submission_id", "left_anti")
        .join(_ingested_ids(star.dim_user, ids), "submission_id", "left_anti")
    )
    start = star.dim_user.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    numbered = assign_ids(signups, "user_id", ["submission_id"], start_after=start)
    return numbered.select(
        "user_id",
        F.col("new_name").alias("name"),
        F.col("new_age").alias("age"),
        F.col("new_country").alias("country"),
        F.col("new_plan").alias("plan"),
        F.col("submitted_on").alias("signup_date"),
        "submission_id",
    )


def ensure_dates(resolved: DataFrame, star: Star, ids: IdRanges | None = None) -> DataFrame:
    """Calendar rows for entry days of valid new submissions that the calendar lacks.

    Only the missing days are added; gaps between them stay unfilled.
    """
    days = valid_new(resolved, star, ids).select(F.col("submitted_on").alias("date")).distinct()
    missing = days.join(star.dim_date.select("date").distinct(), "date", "left_anti")
    return missing.select(*calendar_columns(F.col("date")))


def date_ids(days: DataFrame, star: Star, day_col: str = "submitted_on") -> DataFrame:
    """day, date_id: the smallest stored key of each day, else its ``yyyymmdd`` key."""
    stored = star.dim_date.groupBy("date").agg(F.min("date_id").alias("_stored_id"))
    return (
        days.select(F.col(day_col).alias("date")).distinct()
        .join(stored, "date", "left")
        .select(F.col("date").alias(day_col), F.coalesce("_stored_id", date_key(F.col("date"))).alias("date_id"))
    )


def assign_view_ids(resolved: DataFrame, star: Star, ids: IdRanges | None = None, reached: int = 0) -> DataFrame:
    """submission_id, view_id for valid new submissions: consecutive after the largest view id.

    ``reached`` is an id that stored views are known to have come to; only later ones are looked at.
    """
    start = star.fact_view.where(F.col("view_id") > reached).agg(F.coalesce(F.max("view_id"), F.lit(reached))).scalar()
    new = valid_new(resolved, star, ids).select("submission_id")
    return assign_ids(new, "view_id", ["submission_id"], start_after=start).select("submission_id", "view_id")


def ingest_plan(resolved: DataFrame, star: Star, ids: IdRanges | None = None, reached: int = 0) -> DataFrame:
    """Everything one ingest run decides, one row per submission.

    Columns: submission_id, status ('skipped', 'rejected' or 'accepted'), user_id,
    view_id, reasons, plus the new view's other columns for accepted rows and
    ``new_user`` when the run must create the account. Accounts created by an
    earlier run that stopped before its views are found by submission id and
    reused, so a rerun never adds an account twice.
    """
    skipped_ids = _ingested_ids(star.fact_view, ids).withColumn("_skipped", F.lit(True))
    accounts = star.dim_user.where(F.col("submission_id").isNotNull())
    if ids is not None:
        accounts = accounts.where(within("submission_id", ids))
    stored_accounts = (
        accounts
        .groupBy("submission_id")
        .agg(F.min("user_id").alias("_stored_user"))
    )
    new_users = register_users(resolved, star, ids).select(
        "submission_id", F.col("user_id").alias("_new_user")
    )
    view_ids = assign_view_ids(resolved, star, ids, reached)
    days = date_ids(resolved.where(F.size("errors") == 0), star)
    c = F.col
    joined = (
        resolved.join(skipped_ids, "submission_id", "left")
        .join(stored_accounts, "submission_id", "left")
        .join(new_users, "submission_id", "left")
        .join(view_ids, "submission_id", "left")
        .join(days, "submitted_on", "left")
    )
    status = (
        F.when(c("_skipped"), F.lit("skipped"))
        .when(F.size("errors") > 0, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    user = (
        F.when(c("status") == "skipped", F.lit(None).cast("bigint"))
        .when(~c("is_signup"), c("user_id"))
        .when(c("status") == "rejected", F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(c("_stored_user"), c("_new_user")))
    )
    accepted = c("status") == "accepted"
    return (
        joined.withColumn("status", status)
        .select(
            "submission_id",
            "status",
            user.alias("user_id"),
            F.when(accepted, c("view_id")).alias("view_id"),
            F.when(c("status") == "rejected", c("errors")).otherwise(F.array().cast("array<string>")).alias("reasons"),
            F.when(accepted, c("title_id")).alias("title_id"),
            F.when(accepted, c("device_id")).alias("device_id"),
            F.when(accepted, c("date_id")).alias("date_id"),
            F.when(accepted, c("minutes")).alias("minutes_watched"),
            F.when(accepted, c("completed")).alias("completed"),
            F.when(accepted, c("rating")).alias("rating"),
            (accepted & c("is_signup") & c("_stored_user").isNull()).alias("new_user"),
            "submitted_on",
            "new_name",
            "new_age",
            "new_country",
            "new_plan",
        )
    )


def _valid_sql() -> str:
    from watchstar.operators.submissions import CLEAN_SUBMISSIONS_SQL, RESOLVE_REFERENCES_SQL

    return f"""
  c AS ({CLEAN_SUBMISSIONS_SQL}),
  r AS ({RESOLVE_REFERENCES_SQL}),
  v AS (
    SELECT c.* FROM c JOIN r ON r.submission_id = c.submission_id
    WHERE len(r.errors) = 0
      AND c.submission_id NOT IN (SELECT submission_id FROM fact_view WHERE submission_id IS NOT NULL)
  )"""


REGISTER_USERS_SQL = f"""
WITH {_valid_sql()}
SELECT CAST((SELECT coalesce(max(user_id), 0) FROM dim_user)
            + row_number() OVER (ORDER BY submission_id) AS BIGINT) AS user_id,
       new_name AS name, new_age AS age, new_country AS country, new_plan AS plan,
       submitted_on AS signup_date, submission_id
FROM v
WHERE is_signup
  AND submission_id NOT IN (SELECT submission_id FROM dim_user WHERE submission_id IS NOT NULL)
"""

ENSURE_DATES_SQL = f"""
WITH {_valid_sql()}
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_id, d AS date,
       ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(d)] AS day_name,
       CAST(month(d) AS BIGINT) AS month, CAST(year(d) AS BIGINT) AS year,
       CAST((month(d) + 2) // 3 AS BIGINT) AS quarter,
       CAST(CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend
FROM (SELECT DISTINCT submitted_on AS d FROM v) s
WHERE d NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL)
"""

ASSIGN_VIEW_IDS_SQL = f"""
WITH {_valid_sql()}
SELECT submission_id,
       CAST((SELECT coalesce(max(view_id), 0) FROM fact_view) + row_number() OVER (ORDER BY submission_id) AS BIGINT) AS view_id
FROM v
"""
