"""Declared schemas of the star tables and of the raw form submissions.

Every table is read with its schema declared, never inferred, so a file with a
drifted column type fails at scan time instead of silently changing a result.
All integers are 64-bit; dates are calendar days without a time of day.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_USER = _schema(
    ("user_id", LongType()),
    ("name", StringType()),
    ("age", LongType()),
    ("country", StringType()),
    ("plan", StringType()),
    ("signup_date", DateType()),
    ("submission_id", LongType()),
)

DIM_TITLE = _schema(
    ("title_id", LongType()),
    ("title", StringType()),
    ("kind", StringType()),
    ("genre", StringType()),
    ("release_year", LongType()),
    ("duration_min", LongType()),
    ("age_rating", StringType()),
)

DIM_DEVICE = _schema(
    ("device_id", LongType()),
    ("device_type", StringType()),
    ("os", StringType()),
)

DIM_DATE = _schema(
    ("date_id", LongType()),
    ("date", DateType()),
    ("day_name", StringType()),
    ("month", LongType()),
    ("year", LongType()),
    ("quarter", LongType()),
    ("is_weekend", LongType()),
)

FACT_VIEW = _schema(
    ("view_id", LongType()),
    ("user_id", LongType()),
    ("title_id", LongType()),
    ("device_id", LongType()),
    ("date_id", LongType()),
    ("minutes_watched", LongType()),
    ("completed", LongType()),
    ("rating", LongType()),
    ("submission_id", LongType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("submitted_on", DateType()),
    ("user_id", StringType()),
    ("new_name", StringType()),
    ("new_age", StringType()),
    ("new_country", StringType()),
    ("new_plan", StringType()),
    ("title_id", StringType()),
    ("device_id", StringType()),
    ("minutes", StringType()),
    ("completed", StringType()),
    ("rating", StringType()),
    ("received_at", TimestampNTZType()),
)

STAR_SCHEMAS: dict[str, StructType] = {
    "dim_user": DIM_USER,
    "dim_title": DIM_TITLE,
    "dim_device": DIM_DEVICE,
    "dim_date": DIM_DATE,
    "fact_view": FACT_VIEW,
}

ALL_SCHEMAS: dict[str, StructType] = {**STAR_SCHEMAS, "submissions": SUBMISSIONS}

# Output of the submission cleaning step (one row per submission).
CLEAN_SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("submitted_on", DateType()),
    ("is_signup", BooleanType()),
    ("user_id", LongType()),
    ("new_name", StringType()),
    ("new_age", LongType()),
    ("new_country", StringType()),
    ("new_plan", StringType()),
    ("title_id", LongType()),
    ("device_id", LongType()),
    ("minutes", LongType()),
    ("completed", LongType()),
    ("rating", LongType()),
    ("errors", ArrayType(StringType(), False)),
)

# Long form of the dashboard.
DASHBOARD_SNAPSHOT = _schema(
    ("panel", StringType()),
    ("position", LongType()),
    ("label", StringType()),
    ("detail", StringType()),
    ("metric", StringType()),
    ("value", DoubleType()),
)

# Shape of every data-quality result row.
QUALITY = _schema(
    ("table_name", StringType()),
    ("rule", StringType()),
    ("violations", LongType()),
)
