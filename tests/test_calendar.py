"""The calendar builder."""

from __future__ import annotations

from watchstar.functions.calendar import build_calendar


def test_build_calendar(spark):
    days = build_calendar(spark, "2026-12-28", 7).orderBy("date").collect()
    assert [d.day_name for d in days] == ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]
    assert [d.is_weekend for d in days] == [0, 0, 0, 0, 0, 1, 1]
    assert days[4].date_id == 20270101 and days[4].quarter == 1 and days[0].quarter == 4
