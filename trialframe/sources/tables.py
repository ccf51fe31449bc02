"""Declared schemas of the raw extract, and readers and writers for it.

Every table is read with the columns and types declared here; a missing column fails
the job at analysis time instead of producing silent NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

_I, _L, _D, _S, _F, _B = IntegerType(), LongType(), DateType(), StringType(), DoubleType(), BooleanType()

SCHEMAS: dict[str, list[tuple[str, DataType]]] = {
    "manifest_safe_harbor": [
        ("data_partner_id", _I), ("run_date", _D), ("cdm_name", _S), ("cdm_version", _S),
        ("shift_date_yn", _S), ("max_num_shift_days", _S),
    ],
    "concept_set_members": [
        ("codeset_id", _I), ("concept_set_name", _S), ("version", _I),
        ("is_most_recent_version", _B), ("concept_id", _L), ("concept_name", _S),
    ],
    "concept_sheet": [
        ("concept_set_name", _S), ("indicator_prefix", _S), ("domain", _S), ("pre_during_post", _S),
    ],
    "person": [
        ("person_id", _L), ("year_of_birth", _I), ("month_of_birth", _I), ("day_of_birth", _I),
        ("gender_concept_name", _S), ("race_concept_name", _S), ("ethnicity_concept_name", _S),
        ("data_partner_id", _I), ("five_digit_zip", _S), ("sdoh2_by_preferred_county", _F),
    ],
    "condition_occurrence": [
        ("condition_occurrence_id", _L), ("person_id", _L), ("condition_start_date", _D),
        ("condition_end_date", _D), ("condition_concept_id", _L), ("condition_concept_name", _S),
        ("data_partner_id", _I),
    ],
    "drug_exposure": [
        ("drug_exposure_id", _L), ("person_id", _L), ("drug_exposure_start_date", _D),
        ("drug_exposure_end_date", _D), ("drug_concept_id", _L), ("drug_concept_name", _S),
        ("data_partner_id", _I),
    ],
    "procedure_occurrence": [
        ("procedure_occurrence_id", _L), ("person_id", _L), ("procedure_date", _D),
        ("procedure_concept_id", _L), ("procedure_concept_name", _S), ("data_partner_id", _I),
    ],
    "measurement": [
        ("measurement_id", _L), ("person_id", _L), ("measurement_date", _D),
        ("measurement_concept_id", _L), ("measurement_concept_name", _S),
        ("harmonized_value_as_number", _F), ("value_as_number", _F), ("value_as_concept_id", _L),
        ("unit_concept_name", _S), ("data_partner_id", _I),
    ],
    "microvisits_to_macrovisits": [
        ("visit_occurrence_id", _L), ("person_id", _L), ("visit_start_date", _D),
        ("visit_end_date", _D), ("visit_concept_id", _L), ("visit_concept_name", _S),
        ("macrovisit_id", _S), ("macrovisit_start_date", _D), ("macrovisit_end_date", _D),
        ("likely_hospitalization", _I), ("discharge_to_concept_id", _L), ("data_partner_id", _I),
    ],
    "death": [
        ("person_id", _L), ("death_date", _D), ("datasource_type", _S), ("data_partner_id", _I),
    ],
    "vaccine_fact": [
        ("person_id", _L), ("vax_date_1", _D), ("vax_date_2", _D), ("vax_date_3", _D),
        ("vax_date_4", _D), ("vax_date_5", _D),
    ],
    "long_covid_dates": [
        ("person_id", _L), ("date", _D), ("long_covid", _I), ("window_start", _D),
    ],
}

# Tables that only some extracts hold; ingest does not ask for them.
OPTIONAL_SCHEMAS: dict[str, list[tuple[str, DataType]]] = {
    "device_exposure": [
        ("device_exposure_id", _L), ("person_id", _L), ("device_exposure_start_date", _D),
        ("device_exposure_end_date", _D), ("device_concept_id", _L), ("device_concept_name", _S),
        ("data_partner_id", _I),
    ],
    "observation": [
        ("observation_id", _L), ("person_id", _L), ("observation_date", _D), ("observation_concept_id", _L),
        ("observation_concept_name", _S), ("data_partner_id", _I),
    ],
    "device_observation_codes": [("indicator_prefix", _S), ("domain", _S), ("concept_id", _L), ("concept_name", _S)],
}

# The date that places each event table's row in time.
EVENT_DATE = {
    "condition_occurrence": "condition_start_date",
    "drug_exposure": "drug_exposure_start_date",
    "procedure_occurrence": "procedure_date",
    "measurement": "measurement_date",
    "microvisits_to_macrovisits": "visit_start_date",
    "death": "death_date",
}
# The concept column of each coded event table.
CONCEPT_COLUMN = {
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "procedure_occurrence": "procedure_concept_id",
    "measurement": "measurement_concept_id",
}
# Date and concept column of every table with coded events.
CODED_EVENTS = {name: (EVENT_DATE[name], concept) for name, concept in CONCEPT_COLUMN.items()} | {
    "device_exposure": ("device_exposure_start_date", "device_concept_id"),
    "observation": ("observation_date", "observation_concept_id"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared columns and types."""
    raw = spark.read.parquet(table_path(root, name))
    return raw.select([F.col(c).cast(t).alias(c) for c, t in (SCHEMAS | OPTIONAL_SCHEMAS)[name]])


class StudyTables:
    """Lazy access to the raw tables under one folder: ``tables.person`` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS | OPTIONAL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Persist a result as Parquet at a new location; an existing location is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
