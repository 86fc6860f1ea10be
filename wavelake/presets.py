"""Harmonization rules for the international student assessment, as preset data.

Operators take these tables as arguments, so another survey, or a corrected rule,
is a different preset rather than a code change. Values that must be exact (labels,
column names, offsets) are written out in full.
"""

from __future__ import annotations

from wavelake import CYCLES

# Raw deliveries: table name -> cycles it holds.
DELIVERIES = {
    "wave_2000": (2000,),
    "wave_records": (2003, 2006, 2009, 2012, 2015, 2018, 2022),
}

# Identifier aliases, canonical name -> {cycle: raw column}. A cycle missing from the
# inner dict uses "default"; None means the cycle has no such column (NULL).
IDENTIFIER_ALIASES = {
    "economy_id": {"default": "country"},
    "economy_iso": {"default": "cnt"},
    "cnt": {"default": "cnt"},
    "stratum_id": {2000: "stratid", "default": "strat_code"},
    "cntschid": {"default": "schoolid"},
    "cntstuid": {"default": "stidstd"},
    "subnatio": {"default": "subnatio"},
    "stratum": {2000: None, "default": "stratum"},
    "lang_of_test": {"default": "langtest"},
}

# Home-language item and the label meaning "speaks the test language", per cycle.
HOME_LANGUAGE = {
    2000: ("st17q01", "<Test language>"),
    2003: ("st16q01", "<Test language>"),
    2006: ("st12q01", "Language of test"),
    2009: ("st19q01", "Language of test"),
    2012: ("st25q01", "Language of the test"),
    2015: ("st022q01ta", "Language of test"),
    2018: ("st022q01ta", "Language of the test"),
    2022: ("st022q01ta", "Language of the test"),
}

# Grade item per cycle; to 2009 it is the absolute grade, from 2012 relative to the modal grade.
GRADE_ITEM = {
    2000: "st02q01",
    2003: "st01q01",
    2006: "st01q01",
    2009: "st01q01",
    2012: "grade",
    2015: "grade",
    2018: "grade",
    2022: "grade",
}
ABSOLUTE_GRADE_CYCLES = (2000, 2003, 2006, 2009)
GRADE_SENTINELS = (97.0, 99.0)

# Covariate aliases that are the same raw name wherever present, or cycle-specific.
COVARIATE_ALIASES = {
    "language_at_home": {c: HOME_LANGUAGE[c][0] for c in CYCLES},
    "grade": dict(GRADE_ITEM),
    "age": {"default": "age"},
    "gender": {"default": "gender"},
    "birthplace_self": {2000: "st16q01", "default": None},
    "birthplace_mother": {2000: "st16q02", "default": None},
    "birthplace_father": {2000: "st16q03", "default": None},
    "immig": {2000: None, "default": "immig"},
    "misced": {"default": "misced"},
    "fisced": {"default": "fisced"},
    "pared": {2000: None, "default": "pared"},
    "hisei": {"default": "hisei"},
    "escs": {"default": "escs"},
}
STRING_COVARIATES = (
    "language_at_home",
    "gender",
    "birthplace_self",
    "birthplace_mother",
    "birthplace_father",
    "immig",
    "misced",
    "fisced",
)
DOUBLE_COVARIATES = ("grade", "age", "pared", "hisei", "escs")

# Sex: 2000 delivers codes; later cycles deliver the labels.
SEX_CODES = {2000: {"1": "Female", "2": "Male"}}

# Immigration background: codes by position in 2003 and 2022, labels in 2006-2018.
IMMIGRATION_LABELS = ("Native", "Second-Generation", "First-Generation")
IMMIGRATION_CODES = {
    2003: {"1": "Native", "2": "First-Generation", "3": "Second-Generation"},
    2022: {"1": "Native", "2": "Second-Generation", "3": "First-Generation"},
}
# 2000: birthplace answers meaning native and foreign-born.
BIRTHPLACE_NATIVE = "<Country of Test>"
BIRTHPLACE_FOREIGN = "Another country"
# Score (student native) + (a parent native) -> category.
GENERATION_BY_SCORE = ("First-Generation", "Second-Generation", "Native")

# Age is delivered in months in 2000.
AGE_DIVISOR = {2000: 12.0}
AGE_SENTINELS = (9997.0, 9999.0)

# Sentinel codes stored as values, and what they mean.
NUMERIC_SENTINELS = {
    "age": {9997.0: "not applicable", 9999.0: "system missing"},
    "hisei": {9997.0: "not applicable"},
    "st01q01": {97.0: "not applicable"},
    "st02q01": {99.0: "system missing"},
    "pared": {99.0: "system missing"},
}
CODED_ISCED_SENTINELS = {7.0: "not applicable", 9.0: "system missing"}
LABEL_SENTINELS = {"No Response": "non response", "Invalid": "invalid"}
HISEI_SENTINEL = 9997.0
PARED_SENTINEL = 99.0

# Cycles whose parental education arrives as codes 0-6 rather than labels.
CODED_ISCED_CYCLES = (2000,)

# Years-of-schooling columns of the ISCED sheet, by level ('None' has no column).
ISCED_YEAR_COLUMNS = {
    "ISCED 1": "isced_1",
    "ISCED 2": "isced_2",
    "ISCED 3B, C": "isced_3bc",
    "ISCED 3A, ISCED 4": "isced_3a_4",
    "ISCED 5B": "isced_5b",
    "ISCED 5A, 6": "isced_5a_6",
}
# 2000 lacks the parental-schooling item; it borrows the medians of this cycle.
PARED_DONOR_CYCLE = 2003
PARED_RECIPIENT_CYCLES = (2000,)

# Re-issued indices: where each cycle's occupation and socio-economic index come from.
#   "calibrated": delivered hisei + HISEI_OFFSET, re-issued escs + ESCS_OFFSET
#   "trend": both re-issued
#   "delivered": both as delivered
INDEX_SOURCE = {
    2000: "calibrated",
    2003: "calibrated",
    2006: "calibrated",
    2009: "calibrated",
    2012: "trend",
    2015: "trend",
    2018: "trend",
    2022: "delivered",
}
HISEI_OFFSET = 0.0871992180632055
ESCS_OFFSET = -0.187283287132468
BACKPORT_ID_WIDTH = 5

# Per-cycle id rules: how raw stratum, school and student ids become normalized ids.
# Each rule is a list of steps: ("digits",), ("tail", n), ("pad", n).
ID_RULES = {
    "stratum_id": {
        2000: [("pad", 5)],
        2003: [("tail", 4), ("pad", 5)],
        2006: [("tail", 4), ("pad", 5)],
        2009: [("tail", 4), ("pad", 5)],
        2012: [("digits",), ("tail", 4), ("pad", 5)],
        2015: [("digits",), ("tail", 4), ("pad", 5)],
        2018: [("digits",), ("tail", 4), ("pad", 5)],
        2022: [("digits",), ("tail", 4), ("pad", 5)],
    },
    "school_id": {
        2000: [("tail", 3), ("pad", 5)],
        2003: [],
        2006: [],
        2009: [],
        2012: [("tail", 5)],
        2015: [("tail", 4), ("pad", 5)],
        2018: [("tail", 4), ("pad", 5)],
        2022: [("tail", 4), ("pad", 5)],
    },
    "student_id": {
        2000: [],
        2003: [],
        2006: [],
        2009: [],
        2012: [],
        2015: [("tail", 5)],
        2018: [("tail", 5)],
        2022: [("tail", 5)],
    },
}

# Strata whose name prefix identifies a community that the raw code does not.
STRATUM_SUBNATION_PREFIXES = (
    ("Veltria (Northern)", "Veltria: Northern community"),
    ("Veltria (Southern)", "Veltria: Southern community"),
)
REST_OF_COUNTRY_SUFFIX = ": rest of the country"

# Scale catalogue: major domain per cycle and first linked cycle per domain.
MAJOR_DOMAIN = {
    2000: "literacy",
    2003: "math",
    2006: "science",
    2009: "literacy",
    2012: "math",
    2015: "science",
    2018: "literacy",
    2022: "math",
}
LINKED_FROM = {"literacy": 2000, "math": 2003, "science": 2006}
ALWAYS_LINKED_SCALES = ("math_content_shape", "math_content_change")
REPLICATES = 80
FAY_FACTOR = 0.5
DOMAINS = ("literacy", "math", "science")


def plausible_values(cycle: int) -> int:
    """Number of plausible values delivered in a cycle."""
    return 10 if cycle >= 2015 else 5


MAX_PLAUSIBLE_VALUES = 10

# Final and replicate weight columns of a delivery.
WEIGHTS_2000 = {"literacy": "read", "math": "math", "science": "scie"}


def raw_weight_columns(cycle: int, domain: str) -> tuple[str, list[str]]:
    """Raw final weight and the 80 replicate weight columns for a cycle and domain."""
    if cycle == 2000:
        d = WEIGHTS_2000[domain]
        return f"w_{d}_fstuwt", [f"w_{d}_fstr{k}" for k in range(1, REPLICATES + 1)]
    stem = "w_fstr" if cycle <= 2012 else "w_fsturwt"
    return "w_fstuwt", [f"{stem}{k}" for k in range(1, REPLICATES + 1)]


# Imputation model: outcomes are always imputed, covariates only with enough coverage.
OUTCOME_SCALES = ("literacy", "math", "science")
OUTCOME_SCALES_BY_CYCLE = {2000: ("math_content_shape", "math_content_change")}
IMPUTATION_COVARIATES = (
    "grade_lead",
    "age",
    "sex",
    "immigrant_generation",
    "speaks_test_language_at_home",
    "mothers_isced",
    "fathers_isced",
    "highest_isei",
    "escs",
)
CATEGORICAL_COVARIATES = ("sex", "immigrant_generation", "mothers_isced", "fathers_isced")
BOOLEAN_COVARIATES = ("speaks_test_language_at_home",)

# Levels that regressions compare the others with.
FIRST_LEVELS = {"sex": "Female", "immigrant_generation": "Native"}
