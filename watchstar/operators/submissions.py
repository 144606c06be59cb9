"""Validating the raw entry-form submissions.

A submission is one pass through the entry form: who watched (an existing
account, or a sign-up with name, age, country and plan), what, on which device,
for how long, whether it was finished and an optional rating, all as typed text.
The same submission can be delivered more than once; the earliest delivery is
the one that counts. Every step here is a column expression or a key join, so
it runs as one scan plus one shuffle on the submission id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.functions.text import (
    parse_ascii_int,
    parse_yes_no,
    plan_from_choice,
    sorted_names,
    strip_text,
)
from watchstar.operators.joins import SPREAD, HotKeys, dimension_join, with_spread
from watchstar.sources.star import Star

ANSWERS = (
    "user_id", "new_name", "new_age", "new_country", "new_plan",
    "title_id", "device_id", "minutes", "completed", "rating",
)
_FIRST = ("submitted_on", *ANSWERS)


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission id: the earliest delivery, its delivery count and last arrival.

    The earliest row is picked with a min over a struct led by the arrival time,
    an ordinary aggregate that combines on the map side, so a submission resent
    many times still costs one row per task in the shuffle.
    """
    first = F.min(F.struct("received_at", *_FIRST)).alias("first")
    return (
        submissions.groupBy("submission_id")
        .agg(first, F.count(F.lit(1)).alias("deliveries"), F.max("received_at").alias("last_received_at"))
        .select(
            "submission_id",
            *[F.col(f"first.{c}").alias(c) for c in _FIRST],
            F.col("first.received_at").alias("received_at"),
            "deliveries",
            "last_received_at",
        )
    )


DISTINCT_SUBMISSIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY received_at) AS rn,
         count(*) OVER (PARTITION BY submission_id) AS deliveries,
         max(received_at) OVER (PARTITION BY submission_id) AS last_received_at
  FROM submissions
)
SELECT submission_id, submitted_on, user_id, new_name, new_age, new_country, new_plan, title_id,
       device_id, minutes, completed, rating, received_at, deliveries, last_received_at
FROM r WHERE rn = 1
"""


def parse_submissions(rows: DataFrame) -> DataFrame:
    """Typed answers and sorted error names for rows that already have one row per submission.

    Integers must be plain ASCII digits after trimming Unicode white space; age
    0-120, plan choice 1-3, minutes at least 1 (never capped by the title's
    length), completed a Portuguese yes/no, rating blank or 1-5. Invalid values
    become NULL and their column name goes into ``errors``.
    """
    t = {c: strip_text(F.col(c)) for c in ANSWERS}
    signup = F.col("user_id").isNull()

    user_id = F.when(~signup, parse_ascii_int(t["user_id"]))
    age = parse_ascii_int(t["new_age"])
    new_age = F.when(signup & age.between(0, 120), age)
    new_plan = F.when(signup, plan_from_choice(t["new_plan"]))
    title_id = parse_ascii_int(t["title_id"])
    device_id = parse_ascii_int(t["device_id"])
    minutes_raw = parse_ascii_int(t["minutes"])
    minutes = F.when(minutes_raw >= 1, minutes_raw)
    completed = parse_yes_no(t["completed"])
    rating_blank = t["rating"].isNull() | (t["rating"] == "")
    rating_raw = parse_ascii_int(t["rating"])
    rating = F.when(rating_raw.between(1, 5), rating_raw)

    typed = rows.select(
        "submission_id",
        "submitted_on",
        signup.alias("is_signup"),
        user_id.alias("user_id"),
        F.when(signup, F.coalesce(t["new_name"], F.lit(""))).alias("new_name"),
        new_age.alias("new_age"),
        F.when(signup, F.coalesce(t["new_country"], F.lit(""))).alias("new_country"),
        new_plan.alias("new_plan"),
        title_id.alias("title_id"),
        device_id.alias("device_id"),
        minutes.alias("minutes"),
        completed.alias("completed"),
        rating.alias("rating"),
        F.when(~signup & user_id.isNull(), True).alias("_bad_user"),
        F.when(signup & new_age.isNull(), True).alias("_bad_age"),
        F.when(signup & new_plan.isNull(), True).alias("_bad_plan"),
        (~rating_blank & rating.isNull()).alias("_bad_rating"),
    )
    c = F.col
    errors = sorted_names(
        ("completed", c("completed").isNull()),
        ("device_id", c("device_id").isNull()),
        ("minutes", c("minutes").isNull()),
        ("new_age", c("_bad_age").isNotNull()),
        ("new_plan", c("_bad_plan").isNotNull()),
        ("rating", c("_bad_rating")),
        ("title_id", c("title_id").isNull()),
        ("user_id", c("_bad_user").isNotNull()),
    )
    return typed.withColumn("errors", errors).drop("_bad_user", "_bad_age", "_bad_plan", "_bad_rating")


def clean_submissions(submissions: DataFrame) -> DataFrame:
    """One typed, validated row per submission id, from its earliest delivery."""
    return parse_submissions(distinct_submissions(submissions))


def resolve_references(clean: DataFrame, star: Star) -> DataFrame:
    """Add 'unknown_user', 'unknown_title' and 'unknown_device' errors and the title's duration.

    The account check applies to non-sign-ups only. Each dimension contributes
    its distinct keys, so the lookups cannot multiply submissions; a popular
    title's submissions are salted over many tasks.
    """
    def keys(df: DataFrame, key: str, *extra: str) -> DataFrame:
        present = df.where(F.col(key).isNotNull()).groupBy(key)
        if extra:
            return present.agg(*[F.first(e).alias(e) for e in extra]).withColumn(f"_has_{key}", F.lit(True))
        return present.agg(F.lit(True).alias(f"_has_{key}"))

    users = keys(star.dim_user, "user_id")
    titles = keys(star.dim_title, "title_id", "duration_min")
    devices = keys(star.dim_device, "device_id")
    hot = HotKeys(clean, ["user_id", "title_id", "device_id"])
    joined = dimension_join(with_spread(clean), users, "user_id", "left", hot, bound=star.dim_user)
    joined = dimension_join(joined, titles, "title_id", "left", hot, bound=star.dim_title)
    joined = dimension_join(joined, devices, "device_id", "left", hot, bound=star.dim_device)
    c = F.col
    found = sorted_names(
        ("unknown_device", c("device_id").isNotNull() & c("_has_device_id").isNull()),
        ("unknown_title", c("title_id").isNotNull() & c("_has_title_id").isNull()),
        ("unknown_user", ~c("is_signup") & c("user_id").isNotNull() & c("_has_user_id").isNull()),
    )
    return joined.withColumn("errors", F.array_sort(F.array_union(c("errors"), found))).withColumn(
        "duration_min", F.when(c("_has_title_id"), c("duration_min"))
    ).drop("_has_user_id", "_has_title_id", "_has_device_id", SPREAD)


def rejection_summary(resolved: DataFrame) -> DataFrame:
    """reason, submissions: how many submissions fail each rule (one submission per row)."""
    return (
        resolved.select("submission_id", F.explode("errors").alias("reason"))
        .groupBy("reason")
        .agg(F.count_distinct("submission_id").alias("submissions"))
        .orderBy("reason")
    )


# Unicode white space as Spark's (?U)\s sees it, spelled out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


CLEAN_SUBMISSIONS_SQL = f"""
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY received_at) AS rn FROM submissions
  ) WHERE rn = 1
), t AS (
  SELECT submission_id, submitted_on, user_id IS NULL AS is_signup,
         {_trim_sql('user_id')} AS u, {_trim_sql('new_name')} AS nn, {_trim_sql('new_age')} AS na,
         {_trim_sql('new_country')} AS nc, {_trim_sql('new_plan')} AS np, {_trim_sql('title_id')} AS ti,
         {_trim_sql('device_id')} AS di, {_trim_sql('minutes')} AS mi, lower({_trim_sql('completed')}) AS co,
         {_trim_sql('rating')} AS ra
  FROM first
), p AS (
  SELECT submission_id, submitted_on, is_signup,
         CASE WHEN NOT is_signup THEN {_int_sql('u')} END AS user_id,
         CASE WHEN is_signup THEN coalesce(nn, '') END AS new_name,
         CASE WHEN is_signup AND {_int_sql('na')} BETWEEN 0 AND 120 THEN {_int_sql('na')} END AS new_age,
         CASE WHEN is_signup THEN coalesce(nc, '') END AS new_country,
         CASE WHEN is_signup THEN CASE np WHEN '1' THEN 'free' WHEN '2' THEN 'basico' WHEN '3' THEN 'premium' END END AS new_plan,
         {_int_sql('ti')} AS title_id,
         {_int_sql('di')} AS device_id,
         CASE WHEN {_int_sql('mi')} >= 1 THEN {_int_sql('mi')} END AS minutes,
         CASE WHEN co IN ('s', 'sim') THEN 1 WHEN co IN ('n', 'nao', 'não') THEN 0 END::BIGINT AS completed,
         CASE WHEN {_int_sql('ra')} BETWEEN 1 AND 5 THEN {_int_sql('ra')} END AS rating,
         ra IS NOT NULL AND ra <> '' AS rating_given
  FROM t
)
SELECT submission_id, submitted_on, is_signup, user_id, new_name, new_age, new_country, new_plan,
       title_id, device_id, minutes, completed, rating,
       list_sort(list_filter([
         CASE WHEN completed IS NULL THEN 'completed' END,
         CASE WHEN device_id IS NULL THEN 'device_id' END,
         CASE WHEN minutes IS NULL THEN 'minutes' END,
         CASE WHEN is_signup AND new_age IS NULL THEN 'new_age' END,
         CASE WHEN is_signup AND new_plan IS NULL THEN 'new_plan' END,
         CASE WHEN rating_given AND rating IS NULL THEN 'rating' END,
         CASE WHEN title_id IS NULL THEN 'title_id' END,
         CASE WHEN NOT is_signup AND user_id IS NULL THEN 'user_id' END
       ], lambda x: x IS NOT NULL)) AS errors
FROM p
"""

RESOLVE_REFERENCES_SQL = f"""
WITH c AS ({CLEAN_SUBMISSIONS_SQL})
SELECT c.submission_id, c.user_id, c.title_id, c.device_id,
       (SELECT min(t.duration_min) FROM dim_title t WHERE t.title_id = c.title_id) AS duration_min,
       list_sort(list_concat(c.errors, list_filter([
         CASE WHEN c.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_device d WHERE d.device_id = c.device_id) THEN 'unknown_device' END,
         CASE WHEN c.title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title t WHERE t.title_id = c.title_id) THEN 'unknown_title' END,
         CASE WHEN NOT c.is_signup AND c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.user_id = c.user_id) THEN 'unknown_user' END
       ], lambda x: x IS NOT NULL))) AS errors
FROM c
"""

REJECTION_SUMMARY_SQL = f"""
WITH r AS ({RESOLVE_REFERENCES_SQL})
SELECT reason, count(DISTINCT submission_id) AS submissions
FROM (SELECT submission_id, unnest(errors) AS reason FROM r)
GROUP BY reason ORDER BY reason
"""
