"""Does every submission agree with the account and the view that are stored for it?

Ingest appends accounts, days and views one after the other, so a run that was stopped leaves submissions half
done. The audit reads the tables as they are and names what does not fit. Views and accounts are summarised per
submission before they are compared: all rows of a group equal a value exactly if its smallest and its
largest do and none is NULL, so nothing but fixed-size summaries is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstar.functions.text import sorted_names
from watchstar.operators.joins import dimension_join
from watchstar.operators.submissions import CLEAN_SUBMISSIONS_SQL, RESOLVE_REFERENCES_SQL, clean_submissions, resolve_references
from watchstar.sources.star import Star

# Columns of a view, and the answers that they come from.
_ANSWERED = {
    "title_id": "title_id", "device_id": "device_id", "minutes_watched": "minutes", "completed": "completed",
    "rating": "rating", "date": "submitted_on", "user_id": "user_id",
}
_ACCOUNT = {"name": "new_name", "age": "new_age", "country": "new_country", "plan": "new_plan", "signup_date": "submitted_on"}
# What a summary keeps of a column, and how two summaries are merged: its ends, and whether any value is NULL.
_PARTS = {"min": F.min, "max": F.max, "null": F.max}


def _summary(columns: list[str]) -> list[Column]:
    parts = [(F.min(name), F.max(name), F.max(F.col(name).isNull())) for name in columns]
    return [part.alias(f"{kind}_{name}") for name, ends in zip(columns, parts) for kind, part in zip(_PARTS, ends)]


def _merged(columns: list[str]) -> list[Column]:
    """Summaries of summaries."""
    return [merge(f"{kind}_{name}").alias(f"{kind}_{name}") for name in columns for kind, merge in _PARTS.items()]


def _differs(column: str, answer: Column) -> Column:
    """Whether any summarised row holds something else than ``answer``; NULL equals only NULL."""
    low, high, has_null = (F.col(f"{part}_{column}") for part in _PARTS)
    return ~low.eqNullSafe(answer) | ~high.eqNullSafe(answer) | (has_null & answer.isNotNull())


def ingest_audit(star: Star, submissions: DataFrame) -> DataFrame:
    """submission_id, state, faults: one row for every submission id in ``submissions`` or on a stored view or account.

    ``state`` is 'ingested' if a view carries the id, else 'started' if an account does, else 'rejected' if the
    submission is invalid, else 'open'. ``faults`` are sorted: 'unknown' (not among the submissions), 'invalid'
    (stored all the same), 'repeated' (several views or accounts), the names of view columns that differ from the
    answers ('title_id', 'device_id', 'minutes', 'completed', 'rating', 'date', 'user_id'), and 'account' if the
    account of a sign-up differs from its answers. Copies of a view are one view.
    """
    resolved = resolve_references(clean_submissions(submissions), star).withColumn("given", F.lit(True))

    accounts = star.dim_user.where("submission_id IS NOT NULL")
    details = F.struct(*_ACCOUNT).alias("details")
    carried = accounts.select("submission_id", "user_id", details).groupBy("submission_id").agg(
        F.min("user_id").alias("first_account"), F.max("user_id").alias("last_account"),
        F.min("details").alias("first_details"), F.max("details").alias("last_details"),
    )

    days = star.dim_date.select("date_id", "date")
    views = dimension_join(star.fact_view.where("submission_id IS NOT NULL"), days, "date_id", "left")
    ids, compared = ["submission_id", "user_id"], ["view_id", *(name for name in _ANSWERED if name != "user_id")]
    # One row per submission and account that watched, to see whether the account came from the submission.
    own = accounts.select(*ids, F.lit(True).alias("own")).distinct()
    watched = views.groupBy(*ids).agg(*_summary(compared)).join(own, ids, "left")
    stored = watched.groupBy("submission_id").agg(
        *_merged(compared), *_summary(["user_id"]), F.max(F.col("own").isNull()).alias("foreign_account")
    )

    c = F.col
    found = resolved.join(stored, "submission_id", "full").join(carried, "submission_id", "full")
    viewed, registered = c("min_view_id").isNotNull(), c("first_account").isNotNull()
    unknown, valid = c("given").isNull(), F.size("errors") == 0
    compare = valid & viewed
    wrong_user = F.when(c("is_signup"), c("foreign_account")).otherwise(_differs("user_id", c("user_id")))
    answers = F.struct(*(c(answer).alias(name) for name, answer in _ACCOUNT.items()))
    wrong_account = ~c("first_details").eqNullSafe(answers) | ~c("last_details").eqNullSafe(answers)
    faults = sorted_names(
        ("unknown", unknown),
        ("invalid", ~unknown & ~valid & (viewed | registered)),
        ("repeated", (c("min_view_id") < c("max_view_id")) | (c("first_account") < c("last_account"))),
        ("user_id", compare & wrong_user),
        ("account", valid & registered & c("is_signup") & wrong_account),
        *(
            ("date" if name == "date" else answer, compare & _differs(name, c(answer)))
            for name, answer in _ANSWERED.items() if name != "user_id"
        ),
    )
    state = F.when(viewed, "ingested").when(registered, "started").when(~valid, "rejected").otherwise("open")
    return found.select("submission_id", state.alias("state"), faults.alias("faults"))


def _different_sql(fault: str, stored: str, answer: str) -> str:
    return f"UNION SELECT ok.submission_id, '{fault}' FROM ok JOIN v USING (submission_id) WHERE v.{stored} IS DISTINCT FROM ok.{answer}"


INGEST_AUDIT_SQL = f"""
WITH cleaned AS ({CLEAN_SUBMISSIONS_SQL}), resolved AS ({RESOLVE_REFERENCES_SQL}),
s AS (SELECT cleaned.* EXCLUDE (errors), resolved.errors FROM cleaned JOIN resolved USING (submission_id)),
ok AS (SELECT * FROM s WHERE len(errors) = 0),
v AS (SELECT DISTINCT f.*, d.date FROM fact_view f LEFT JOIN dim_date d ON d.date_id = f.date_id WHERE f.submission_id IS NOT NULL),
a AS (SELECT * FROM dim_user WHERE submission_id IS NOT NULL),
stored AS (SELECT submission_id FROM v UNION SELECT submission_id FROM a),
faults AS (
  SELECT submission_id, 'unknown' AS fault FROM stored WHERE submission_id NOT IN (SELECT submission_id FROM s)
  UNION SELECT submission_id, 'invalid' FROM s JOIN stored USING (submission_id) WHERE len(errors) > 0
  UNION SELECT submission_id, 'repeated' FROM v GROUP BY submission_id HAVING count(DISTINCT view_id) > 1
  UNION SELECT submission_id, 'repeated' FROM a GROUP BY submission_id HAVING count(DISTINCT user_id) > 1
  {_different_sql('title_id', 'title_id', 'title_id')}
  {_different_sql('device_id', 'device_id', 'device_id')}
  {_different_sql('minutes', 'minutes_watched', 'minutes')}
  {_different_sql('completed', 'completed', 'completed')}
  {_different_sql('rating', 'rating', 'rating')}
  {_different_sql('date', 'date', 'submitted_on')}
  {_different_sql('user_id', 'user_id', 'user_id')} AND NOT ok.is_signup
  UNION SELECT ok.submission_id, 'user_id' FROM ok JOIN v USING (submission_id)
    LEFT JOIN a ON a.submission_id = v.submission_id AND a.user_id = v.user_id WHERE ok.is_signup AND a.user_id IS NULL
  UNION SELECT ok.submission_id, 'account' FROM ok JOIN a USING (submission_id) WHERE ok.is_signup AND (
    a.name IS DISTINCT FROM ok.new_name OR a.age IS DISTINCT FROM ok.new_age OR a.country IS DISTINCT FROM ok.new_country
    OR a.plan IS DISTINCT FROM ok.new_plan OR a.signup_date IS DISTINCT FROM ok.submitted_on)
)
SELECT i.submission_id,
       CASE WHEN i.submission_id IN (SELECT submission_id FROM v) THEN 'ingested'
            WHEN i.submission_id IN (SELECT submission_id FROM a) THEN 'started'
            WHEN i.submission_id IN (SELECT submission_id FROM ok) THEN 'open' ELSE 'rejected' END AS state,
       coalesce((SELECT list(fault ORDER BY fault) FROM faults WHERE faults.submission_id = i.submission_id), []) AS faults
FROM (SELECT submission_id FROM s UNION SELECT submission_id FROM stored) i
"""
