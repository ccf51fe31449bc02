"""Category recodes and stable pseudo-random draws as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialframe import spec


def recode(column: Column, mapping: dict[str, str], default: str) -> Column:
    """Exact, case-sensitive lookup of ``column`` in ``mapping``; anything else is ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.when(column.isNotNull(), lookup[column]), F.lit(default))


def race_group(race_name: Column) -> Column:
    return recode(race_name, spec.RACE_GROUPS, "Unknown")


def race_ethnicity(race: Column, ethnicity_name: Column) -> Column:
    """Hispanic ethnicity (or race) overrides race; otherwise race plus ' Non-Hispanic'."""
    hispanic = (ethnicity_name == F.lit(spec.HISPANIC_ETHNICITY)) | (race == F.lit("Hispanic or Latino"))
    return (
        F.when(F.coalesce(hispanic, F.lit(False)), F.lit("Hispanic or Latino Any Race"))
        .when(race == F.lit("Unknown"), F.lit("Unknown"))
        .otherwise(F.concat(race, F.lit(" Non-Hispanic")))
    )


def text_as_int(text: Column) -> Column:
    """Shift-day text as an integer: '' and any-case 'na' are 0, other non-numbers NULL."""
    trimmed = F.trim(text)
    return F.when((trimmed == "") | (F.lower(trimmed) == "na"), F.lit(0)).otherwise(trimmed.try_cast("int"))


_UNIT = float(1 << 53)


def stable_uniform(seed: int, key: Column) -> Column:
    """A draw in [0, 1) fixed by (seed, key): equal on every rerun and partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def bmi_category(bmi: Column) -> Column:
    """BMI class: under 25, 25-30, 30-40, 40 and over; 0 or NULL is MISSING."""
    return (
        F.when(bmi.isNull() | (bmi == 0), F.lit("MISSING"))
        .when(bmi < 25, F.lit("UNDER_25"))
        .when(bmi < 30, F.lit("25_TO_30"))
        .when(bmi < 40, F.lit("30_TO_40"))
        .otherwise(F.lit("40_AND_OVER"))
    )
