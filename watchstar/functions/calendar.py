"""Calendar attributes of a date, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese day names, Monday first, as the calendar stores them.
DAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

WEEKEND_LABEL = "Fim de semana"
WEEKDAY_LABEL = "Dia de semana"


def date_key(date: Column) -> Column:
    """The ``yyyymmdd`` key of a date, as BIGINT."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("bigint")


def day_name(date: Column) -> Column:
    # weekday() counts Monday as 0; element_at counts from 1.
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.weekday(date) + 1)


def calendar_columns(date: Column) -> list[Column]:
    """date_id, date, day_name, month, year, quarter, is_weekend for ``date``."""
    return [
        date_key(date).alias("date_id"),
        date.alias("date"),
        day_name(date).alias("day_name"),
        F.month(date).cast("bigint").alias("month"),
        F.year(date).cast("bigint").alias("year"),
        F.quarter(date).cast("bigint").alias("quarter"),
        F.when(F.weekday(date) >= 5, 1).otherwise(0).cast("bigint").alias("is_weekend"),
    ]


def day_type(is_weekend: Column) -> Column:
    """'Fim de semana' for weekend days, 'Dia de semana' otherwise."""
    return F.when(is_weekend == 1, F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL))


def build_calendar(spark, start: str, days: int):
    """One calendar row per day from ``start`` (``YYYY-MM-DD``) for ``days`` days."""
    day = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    return spark.range(days).select(*calendar_columns(day))
