"""Date expressions: calendar labels, whole-year ages and day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar day of a timestamp (or a date unchanged)."""
    return F.to_date(ts)


def age_years(birth: Column, at: Column) -> Column:
    """Whole years completed from ``birth`` to ``at``.

    A birthday not yet reached in the year of ``at`` takes one year off; a
    29 February birthday is reached on 1 March in other years.
    """
    before_birthday = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth))
    )
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def ten_year_band(age: Column) -> Column:
    return (F.floor(age / F.lit(10)) * F.lit(10)).cast("int")


def quarter_label(d: Column) -> Column:
    """Year and quarter as 'YYYY-Qn'; NULL for a NULL date."""
    return F.when(d.isNotNull(), F.format_string("%04d-Q%d", F.year(d), F.quarter(d)))


def month_label(ts: Column) -> Column:
    """Year and month as 'YYYY-MM'."""
    return F.date_format(ts, "yyyy-MM")


def week_start(d: Column) -> Column:
    """Monday of the ISO week of ``d``."""
    return F.to_date(F.date_trunc("week", d))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates or timestamps, by calendar day)."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Elapsed seconds between two timestamps without a time zone, exact to the microsecond.

    Subtracting them directly keeps the session's time zone, and its clock changes, out.
    """
    return (later - earlier).cast("interval second").cast("decimal(24,6)")


def within_days(day: Column, index_date: Column, days: int) -> Column:
    """``day`` falls from ``index_date`` through ``days`` days after it."""
    return (day >= index_date) & (day <= F.date_add(index_date, days))
