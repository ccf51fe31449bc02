"""Study constants: code-list names, lab rules, eras, windows and weights.

The operators take these as parameters; this module is the preset for the antiviral
study. Values that decide results are stated here once, as plain text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Analysis date used wherever "today" would otherwise enter a result.
AS_OF = dt.date(2024, 12, 31)
# Earliest plausible event date, and the slack allowed after a site's extraction date.
DATE_FLOOR = dt.date(2018, 1, 1)
EXTRACTION_SLACK_DAYS = 730
# Birth dates before this are implausible.
BIRTH_FLOOR = dt.date(1902, 1, 1)
# Study start: persons indexed earlier are not analysed.
STUDY_START = dt.date(2021, 12, 1)

# Concept sets (names in concept_set_members) read directly by the operators.
SET_VIRAL_TEST = "covid_pcr_antigen_tests"
SET_ANTIBODY_TEST = "covid_antibody_tests"
SET_RESULT_POSITIVE = "result_positive"
SET_RESULT_NEGATIVE = "result_negative"
SET_DIAGNOSIS = "covid_diagnosis"
SET_STUDY_DRUG = "study_antiviral"
SET_BMI = "body_mass_index"
SET_WEIGHT = "body_weight"
SET_HEIGHT = "body_height"
SETS_OXYGEN = ("supplemental_oxygen", "high_flow_oxygen", "noninvasive_ventilation")
SET_DISCHARGE_DECEASED = "discharge_deceased"
SET_DISCHARGE_HOSPICE = "discharge_hospice"

# Domain words of the concept sheet that name event tables.
FLAG_DOMAINS = ("condition_occurrence", "drug_exposure", "procedure_occurrence")
ALL_DOMAINS = ("condition_occurrence", "drug_exposure", "procedure_occurrence", "measurement")

# Emergency-room visit names (visit_concept_name), all four.
ED_VISIT_NAMES = (
    "Emergency Room and Inpatient Visit",
    "Emergency Room - Hospital",
    "Emergency Room Visit",
    "Emergency Room Critical Care Facility",
)
# Emergency visits that can start an index-associated ED episode (no inpatient part).
ED_ONLY_VISIT_NAMES = (
    "Emergency Room Visit",
    "Emergency Room - Hospital",
    "Emergency Room Critical Care Facility",
)

# Death sources in priority order, with the short names used in column names.
DEATH_SOURCES = (
    ("Original death table", "omop"),
    ("SSA", "ssa"),
    ("PRIVATEOBIT", "privateobit"),
    ("OBITDOTCOM", "obitdotcom"),
)

# Race names (race_concept_name, exact) and the group each maps to; others are Unknown.
RACE_GROUPS = {
    "Hispanic": "Hispanic or Latino",
    "Asian": "Asian",
    "Asian Indian": "Asian",
    "Chinese": "Asian",
    "Filipino": "Asian",
    "Japanese": "Asian",
    "Korean": "Asian",
    "Vietnamese": "Asian",
    "Black or African American": "Black or African American",
    "Black": "Black or African American",
    "African American": "Black or African American",
    "White": "White",
    "Native Hawaiian or Other Pacific Islander": "Native Hawaiian or Other Pacific Islander",
    "Other Pacific Islander": "Native Hawaiian or Other Pacific Islander",
    "American Indian or Alaska Native": "American Indian or Alaska Native",
    "Other": "Other",
    "Other Race": "Other",
    "Multiple races": "Other",
    "Multiple race": "Other",
    "More than one race": "Other",
}
HISPANIC_ETHNICITY = "Hispanic or Latino"

# Variant eras: (label, first day). An era runs to the next era's first day; NULL is OTHER.
ERAS = (
    ("PREALPHA", None),
    ("ALPHA", dt.date(2021, 3, 1)),
    ("DELTA", dt.date(2021, 7, 1)),
    ("OMICRON_BA2", dt.date(2021, 12, 16)),
    ("OMICRON_X", dt.date(2022, 10, 1)),
    ("OMICRON_E_HV", dt.date(2023, 7, 1)),
    ("OMICRON_LATE", dt.date(2024, 1, 1)),
)


@dataclass(frozen=True)
class LabSpec:
    """One study lab: unit rule, reportable maximum, normal range and choice rule."""

    name: str
    cap: float
    low: float | None  # inclusive lower normal limit, None when unbounded
    high: float | None  # inclusive upper normal limit, None when unbounded
    both_abnormal: str  # "farther", "min", "max", "crp" or "creatinine"


# The ten labs with cap, normal range and the rule used when both daily extremes are abnormal.
LABS = (
    LabSpec("CRP", 160.0, 0.0, 10.0, "crp"),
    LabSpec("WBC", 99900.0, 4500.0, 11000.0, "farther"),
    LabSpec("LYMPH", 50949.0, 1000.0, 4800.0, "farther"),
    LabSpec("ALBUMIN", 7.0, 3.4, 5.4, "farther"),
    LabSpec("ALT", 400.0, 7.0, 56.0, "farther"),
    LabSpec("EGFR", 202.7, 90.0, None, "min"),
    LabSpec("DIABETES_A1C", 100.0, None, 6.5, "min"),
    LabSpec("HEMOGLOBIN", 25.0, 12.0, 17.0, "farther"),
    LabSpec("CREATININE", 25.0, 0.5, 7.5, "creatinine"),
    LabSpec("PLT", 999000.0, 140000.0, 450000.0, "farther"),
)
LAB_NAMES = tuple(lab.name for lab in LABS)
# Haemoglobin normal ranges by sex.
HEMOGLOBIN_RANGES = {"MALE": (13.0, 17.0), "FEMALE": (12.0, 16.0)}

# Body measures: plausible ranges for recorded BMI, weight (kg) and height (m).
BMI_RANGE = (10.0, 100.0)
WEIGHT_RANGE = (5.0, 300.0)
HEIGHT_RANGE = (0.6, 2.43)

# Look-back windows per concept flag prefix: (days before the trial date, days before
# that the window ends). None means unbounded. Every other prefix: all history up to t.
LOOKBACK_WINDOWS = {
    "STUDY_DRUG": (None, 1),
    "CONTRAINDICATION_INDUCER": (90, 0),
    "CONTRAINDICATION_ANTIARRHYTHMIC": (90, 0),
    "CONTRAINDICATION_SEDATIVE": (90, 0),
    "OTHER_TREATMENT": (30, 0),
}
DEFAULT_LOOKBACK = (None, 0)

# Charlson comorbidity weights; (severe, mild) pairs count the severe form only.
CHARLSON_SINGLE = {
    "CCI_MI": 1,
    "CCI_CHF": 1,
    "CCI_PVD": 1,
    "CCI_CVD": 1,
    "CCI_DEMENTIA": 1,
    "CCI_CPD": 1,
    "CCI_RHEUM": 1,
    "CCI_PUD": 1,
    "CCI_HEMIPLEGIA": 2,
    "CCI_KIDNEY": 2,
    "CCI_HIV": 6,
}
CHARLSON_PAIRS = (
    ("CCI_SEVERE_LIVER", 3, "CCI_MILD_LIVER", 1),
    ("CCI_DIABETES_COMPLICATED", 2, "CCI_DIABETES", 1),
    ("CCI_METASTATIC", 6, "CCI_CANCER", 2),
)

# Outcome horizon in days for the short-term outcomes and the long-horizon outcome.
HORIZON_DAYS = 14
LONG_HORIZON_DAYS = 180
# Normal quantile for 95% intervals.
Z95 = 1.959964
