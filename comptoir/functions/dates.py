"""Date parsing and calendar periods.

Periods are computed on dates and labelled as text: ``2024`` for a year,
``2024-01`` for a month, ``2024-12-30/2025-01-05`` for a Monday-to-Sunday
week and ``2024-01-07`` for a day.  Label order is time order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

GRAINS = ("year", "month", "week", "day")

# Output column holding each grain's label in the revenue tables.
REVENUE_PERIOD_COLUMN = {"year": "annee", "month": "mois", "week": "semaine", "day": "jour"}


def parse_date_lenient(c: Column) -> Column:
    """The date of text in form ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.

    The time of day is dropped.  Any other form, or an impossible date or
    time such as ``2023-02-29`` or ``24:00:00``, gives null.  The patterns
    fix the form; Spark's own date and zone-free timestamp casts, which are
    faster than pattern-driven parsing, then check the calendar.
    """
    return (F.when(c.rlike(DATE_TIME_PATTERN), F.to_date(c.try_cast("timestamp_ntz")))
            .when(c.rlike(DATE_PATTERN), c.try_cast("date")))


def is_unreadable_date(c: Column) -> Column:
    """True for non-null text that :func:`parse_date_lenient` cannot read."""
    return c.isNotNull() & parse_date_lenient(c).isNull()


def period_start(d: Column, grain: str) -> Column:
    """First day of the period of ``grain`` holding date ``d``."""
    if grain == "day":
        return d
    if grain in ("year", "month", "week"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")


def period_label(start: Column, grain: str) -> Column:
    """Text label of the period of ``grain`` starting on date ``start``."""
    if grain == "year":
        return F.date_format(start, "yyyy")
    if grain == "month":
        return F.date_format(start, "yyyy-MM")
    if grain == "day":
        return F.date_format(start, "yyyy-MM-dd")
    if grain == "week":
        return F.concat_ws("/", F.date_format(start, "yyyy-MM-dd"),
                           F.date_format(F.date_add(start, 6), "yyyy-MM-dd"))
    raise ValueError(f"unknown grain {grain!r}")


def period_of(d: Column, grain: str) -> Column:
    """Label of the period of ``grain`` holding date ``d``."""
    return period_label(period_start(d, grain), grain)


def month_index(d: Column) -> Column:
    """Months since year 0 of date ``d``: consecutive months differ by 1."""
    return F.year(d) * 12 + F.month(d) - 1


def parse_date_strict(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The date of text in form ``fmt``; unreadable text fails the query.

    With ANSI mode on (the default), ``to_timestamp`` raises on text it
    cannot read, so a job using this stops instead of producing nulls.
    """
    return F.to_date(F.to_timestamp(c, fmt))
