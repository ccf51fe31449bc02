"""Date expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialframe import spec


def plausible_date(
    date: Column,
    extracted: Column,
    floor: dt.date = spec.DATE_FLOOR,
    slack_days: int = spec.EXTRACTION_SLACK_DAYS,
) -> Column:
    """True when ``floor <= date < extracted + slack_days``; NULL when either is NULL."""
    return (date >= F.lit(floor)) & (date < F.date_add(extracted, slack_days))


def repaired_birth_date(year: Column, month: Column, day: Column) -> Column:
    """Birth date from partial parts: month NULL or 0 -> 7, day NULL -> 1, day 0 -> 7.

    A NULL year, or a calendar-impossible date, gives NULL.
    """
    m = F.when(month.isNull() | (month == 0), F.lit(7)).otherwise(month)
    d = F.when(day.isNull(), F.lit(1)).when(day == 0, F.lit(7)).otherwise(day)
    text = F.format_string("%04d-%02d-%02d", year, m, d)
    return F.when(year.isNotNull() & (year > 0), F.try_to_date(text, "yyyy-MM-dd"))


def whole_years_between(later: Column, earlier: Column) -> Column:
    """Completed years: floor of unrounded months between the dates, over 12."""
    return F.floor(F.months_between(later, earlier, roundOff=False) / 12).cast("int")


def era_label(date: Column, eras=spec.ERAS) -> Column:
    """Variant era of a date; intervals are left-closed and a NULL date is OTHER."""
    expr = F.when(date.isNull(), F.lit("OTHER"))
    for label, start in reversed(eras):
        if start is not None:
            expr = expr.when(date >= F.lit(start), F.lit(label))
    return expr.otherwise(F.lit(eras[0][0]))


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")
