"""Code lists: current concept-set members, the concept sheet, and per-day concept flags.

Code lists are fixed-size reference data (hundreds to a few thousand codes at any data
scale), so every join of events to them is a broadcast hash join that Spark plans from
file statistics; the event side is never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.sources.tables import CODED_EVENTS


def current_members(members: DataFrame) -> DataFrame:
    """(concept_set_name, concept_id) of the most recent version of every set."""
    return (
        members.filter(F.col("is_most_recent_version"))
        .select("concept_set_name", "concept_id")
        .dropDuplicates()
    )


def concept_ids(members: DataFrame, names: str | Iterable[str]) -> DataFrame:
    """Distinct current concept ids of one or more named sets, as ``concept_id``."""
    names = [names] if isinstance(names, str) else list(names)
    return (
        current_members(members)
        .filter(F.col("concept_set_name").isin(names))
        .select("concept_id")
        .dropDuplicates()
    )


def resolve_concepts(sheet: DataFrame, members: DataFrame, domains: Iterable[str] = spec.ALL_DOMAINS) -> DataFrame:
    """Concept map: one row per (domain, concept_id, indicator_prefix, concept_set_name).

    A sheet row applies to every domain word its ``domain`` text contains; its set name is
    trimmed and matched exactly to current set versions.
    """
    domains = list(domains)
    per_domain = F.array(*[F.when(F.col("domain").contains(d), F.lit(d)) for d in domains])
    rows = (
        sheet.select(
            F.trim("concept_set_name").alias("concept_set_name"),
            "indicator_prefix",
            F.explode(per_domain).alias("domain_word"),
        )
        .filter(F.col("domain_word").isNotNull())
    )
    return (
        rows.join(current_members(members), "concept_set_name")
        .select(
            F.col("domain_word").alias("domain"),
            "concept_id",
            "indicator_prefix",
            "concept_set_name",
        )
        .dropDuplicates()
    )


def coded_events(events: DataFrame, table: str, concept_map: DataFrame) -> DataFrame:
    """Dated events of ``table`` tagged with every prefix their concept maps to.

    Returns (person_id, date, indicator_prefix), one row per event and prefix, repeats kept.
    """
    codes = concept_map.filter(F.col("domain") == table).select(
        F.col("concept_id").alias("_cid"), "indicator_prefix"
    ).dropDuplicates()
    date_col, concept_col = CODED_EVENTS[table]
    return (
        events.select("person_id", F.col(date_col).alias("date"), F.col(concept_col).alias("_cid"))
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(codes), "_cid")
        .select("person_id", "date", "indicator_prefix")
    )


def domain_flags(tables: dict[str, DataFrame], concept_map: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (person_id, date, indicator_prefix) over the given event tables.

    ``tables`` maps a domain word to its event table; only persons in ``persons`` count.
    Events are reduced to distinct person-days before they meet the person list, so a
    very active person adds at most one row per day and prefix to the join.
    """
    frames = [coded_events(df, name, concept_map) for name, df in tables.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.dropDuplicates().join(persons.select("person_id"), "person_id", "left_semi")


def pivot_flags(long_flags: DataFrame, prefixes: list[str], keys: list[str]) -> DataFrame:
    """Wide 0/1 columns, one per prefix (lower case), zero where absent."""
    wide = long_flags.groupBy(*keys).pivot("indicator_prefix", prefixes).agg(F.max(F.lit(1)))
    renamed = [F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("int").alias(p.lower()) for p in prefixes]
    return wide.select(*keys, *renamed)
