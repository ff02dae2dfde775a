"""Preparation pipelines: raw table in, model-ready feature table out.

Each pipeline is a chain of lazy DataFrame steps with a few small fits
(aggregates returning per-column statistics or level lists), so Catalyst
plans the whole chain and the data is scanned once per fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import checkpoint, qcol
from ..functions.scalar import guarded_log, person_type, spend_flags, split_pair
from ..functions.scalar import parse_top_coded as parse_coded
from ..operators.aggregates import check_unique_key, collapse_panel
from ..operators.cleaning import cleaning_losses as losses
from ..operators.cleaning import drop_blank_rows, drop_nonfinite_rows
from ..operators.features import (
    DummyEncoding,
    Standardizer,
    fit_auto_dummy_encoding,
    fit_dummy_encoding,
    fit_standardizer,
    split_columns,
)
from ..operators.sampling import sample_one_per_group
from ..sources.schemas import DECLARED
from ..sources.tables import normalize_nan, read_table
from .columns import (
    PANEL_CATEGORICAL,
    PANEL_OUTCOMES,
    PANEL_SCALED,
    PANEL_UNSCALED,
    RISK_CATEGORICAL,
    RISK_ID_COLUMNS,
    RISK_LABEL,
    RISK_SCALED,
    TOP_CODED_LABEL,
    TOP_CODED_VALUE,
)

PANEL_TARGETS = ["log_total", "log_component", "any_spend", "part_spend", "other_only"]


@dataclass
class Prepared:
    """A prepared table: ``row_id``, ordered ``features`` and optional ``targets``."""

    data: DataFrame
    row_id: str
    features: list[str]
    targets: list[str]
    scaler: Standardizer | None = None
    encoding: DummyEncoding | None = None

    def feature_frame(self) -> DataFrame:
        return self.data.select(self.row_id, *self.features)


@dataclass
class PanelPreparation:
    """Fitted state of the panel preparation, reusable for persons who come later."""

    scaler: Standardizer
    encoding: DummyEncoding

    @property
    def features(self) -> list[str]:
        return PANEL_SCALED + PANEL_UNSCALED + self.encoding.dummy_names()

    def transform(self, persons: DataFrame) -> DataFrame:
        """Features and targets of each person; levels not seen when fitting get no dummy."""
        encoded = self.encoding.transform(self.scaler.transform(persons)).drop(*PANEL_OUTCOMES)
        return encoded.select("zper", *[qcol(c) for c in self.features], *PANEL_TARGETS)


def collapse_persons(clean: DataFrame, seed: int = 42) -> DataFrame:
    """One row per person of a panel without missing values, with spend flags and logs.

    Flags and logs are derived after averaging and before any scaling.
    """
    person = collapse_panel(clean, "zper", PANEL_CATEGORICAL, drop=["rownames", "received_at"], seed=seed)
    flags = spend_flags("meddol", "inpdol")
    derived = person.select(
        "*",
        *[e.alias(n) for n, e in flags.items()],
        guarded_log("meddol").alias("log_total"),
        guarded_log("inpdol").alias("log_component"),
        person_type("child", "fchild").alias("person_type"),
    ).drop("child", "fchild")
    # One row per person; cut the lineage once so the fits reuse it.
    return checkpoint(derived)


def fit_panel(persons: DataFrame) -> PanelPreparation:
    """Fit scaling and dummy levels; age and log income stay unscaled."""
    categorical = [c for c in PANEL_CATEGORICAL if c not in ("child", "fchild")] + ["person_type"]
    return PanelPreparation(fit_standardizer(persons, PANEL_SCALED), fit_dummy_encoding(persons, categorical))


def prepare_panel_table(panel: DataFrame, seed: int = 42) -> Prepared:
    """Clean, collapse per person, derive flags and logs, scale, recode, encode.

    Rows with any missing or non-finite value are dropped first (every
    column counts). Outcome columns are removed from the features and the
    targets kept beside them.
    """
    persons = collapse_persons(drop_nonfinite_rows(panel), seed)
    prep = fit_panel(persons)
    return Prepared(prep.transform(persons), "zper", prep.features, PANEL_TARGETS, prep.scaler, prep.encoding)


def prepare_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared person-level spending table: features and the spend targets."""
    return prepare_panel_table(read_table(spark, tables_dir, "spend_panel")).data


@dataclass
class RiskPreparation:
    """Fitted state of the risk preparation, reusable on other rows (e.g. a test fold)."""

    scaler: Standardizer
    encoding: DummyEncoding

    def transform(self, cleaned: DataFrame) -> DataFrame:
        return self.encoding.transform(self.scaler.transform(cleaned))

    @property
    def features(self) -> list[str]:
        return list(self.scaler.columns) + ["age", "log_income"] + self.encoding.dummy_names()


RISK_SCALED_PREPARED = RISK_SCALED + ["systolic", "diastolic"]


def clean_cross_section(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row cleaning of the risk table before any fit.

    Drops rows with a missing or non-finite value, takes ln(income) (rows
    with income <= 0 have no logarithm and are dropped), splits the blood
    pressure reading (malformed readings are dropped and returned apart),
    and removes the id and region columns. The patient id is kept as the
    row id, outside the features. Returns (cleaned rows, malformed rows).
    """
    clean = drop_nonfinite_rows(normalize_nan(patients))
    parts = split_pair("blood_pressure")
    split = clean.select(
        "*", parts["first"].alias("systolic"), parts["second"].alias("diastolic"),
        parts["malformed"].alias("_bad"),
    )
    malformed = split.filter(F.col("_bad")).drop("_bad")
    good = split.filter(~F.col("_bad")).drop("_bad")
    logged = good.filter(F.col("income") > 0).withColumn("log_income", F.log("income"))
    cleaned = logged.drop("income", "blood_pressure", *[c for c in RISK_ID_COLUMNS if c != "patient_id"])
    return cleaned.withColumn("label", F.col(RISK_LABEL).cast("int")).drop(RISK_LABEL), malformed


def fit_cross_section(cleaned: DataFrame) -> RiskPreparation:
    """Fit scaling (population deviation) and dummy levels on cleaned rows."""
    scaler = fit_standardizer(cleaned, RISK_SCALED_PREPARED)
    encoding = fit_dummy_encoding(cleaned, RISK_CATEGORICAL)
    return RiskPreparation(scaler, encoding)


def prepare_cross_section_table(patients: DataFrame) -> Prepared:
    """Clean, log income, split blood pressure, drop ids, scale, encode, separate the label.

    Age and log income stay unscaled (age then weighs more in an embedding).
    """
    cleaned, _ = clean_cross_section(patients)
    prep = fit_cross_section(cleaned)
    data = prep.transform(cleaned).select("patient_id", *prep.features, "label")
    return Prepared(data, "patient_id", prep.features, ["label"], prep.scaler, prep.encoding)


def prepare_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared patient table: scaled and encoded features and the label."""
    return prepare_cross_section_table(read_table(spark, tables_dir, "risk_patients")).data


SURVEY_DROP = ["iwbeg"]


@dataclass
class SurveyHalves:
    """One sampled row per person split into two tables with no shared feature."""

    prepared: Prepared
    left: list[str]
    right: list[str]
    key_report: DataFrame


def prepare_survey_table(survey: DataFrame, seed: int = 42) -> SurveyHalves:
    """Clean the survey, encode strings, parse education, keep one wave per
    person, check the key and split the feature columns in two.

    Dummy levels are fitted on all cleaned rows, before sampling. The
    interview month is dropped before encoding (it is a date, not a
    category). The person key stays as the row id, outside the features,
    so a rematch can be scored against the truth.
    """
    spark = survey.sparkSession
    clean = drop_blank_rows(survey.drop(*SURVEY_DROP))
    encoding = fit_auto_dummy_encoding(clean, exclude=["raedyrs"], blank_is_missing=True)
    parsed = parse_coded("raedyrs", TOP_CODED_LABEL, TOP_CODED_VALUE, TOP_CODED_VALUE)
    encoded = encoding.transform(clean).select(
        "*", parsed["years"].cast("double").alias("education_years"),
        parsed["top_coded"].cast("double").alias("education_top_coded"),
    ).drop("raedyrs")
    one = sample_one_per_group(encoded, "hhidpn", seed=seed)
    report = check_unique_key(one, ["hhidpn"])
    features = [c for c in one.columns if c not in ("hhidpn", "wave")]
    split = split_columns(spark, features, seed=seed).collect()
    left = [r["column_name"] for r in sorted(split, key=lambda r: r["place"]) if r["half"] == 1]
    right = [r["column_name"] for r in sorted(split, key=lambda r: r["place"]) if r["half"] == 2]
    data = one.select("hhidpn", *[qcol(c).cast("double").alias(c) for c in left + right])
    return SurveyHalves(Prepared(data, "hhidpn", left + right, []), left, right, report)


def prepare_survey_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One survey row per person: the key, and the features of each half as one struct.

    A person who occurs twice is an error.
    """
    halves = prepare_survey_table(read_table(spark, tables_dir, "survey_waves"))
    if halves.key_report.first()["has_repeats"]:
        raise ValueError("a person occurs more than once in the prepared survey")
    return halves.prepared.data.select(
        "hhidpn", *[F.struct(*[qcol(c) for c in half]).alias(name)
                    for name, half in (("half_1", halves.left), ("half_2", halves.right))])


# The tables that fusions start from, and whether empty texts count as missing there.
FUSED_TABLES = {"spend_panel": False, "risk_patients": False, "survey_waves": True}


def cleaning_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns cost the most rows when incomplete rows are dropped before a fusion."""
    parts = [losses(read_table(spark, tables_dir, name), blank).select(F.lit(name).alias("table_name"), "*")
             for name, blank in FUSED_TABLES.items()]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).select(
        "table_name", "column_name", "total_rows", "bad_rows", "only_cause", "kept_rows")


def _losses_sql() -> str:
    parts = []
    for table, blank in FUSED_TABLES.items():
        fields = [(f.name, f.dataType.simpleString()) for f in DECLARED[table].fields]
        tests = [f"{c} IS NULL" + (f" OR isnan({c})" + ("" if blank else f" OR isinf({c})") if t == "double"
                                   else f" OR {c} = ''" if blank and t == "string" else "") for c, t in fields]
        flags = ", ".join(f"coalesce(({test}), true)::INT AS {c}" for (c, _), test in zip(fields, tests))
        total = " + ".join(c for c, _ in fields)
        parts += [f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows,
  count(*) FILTER ({c} = 1) AS bad_rows, count(*) FILTER ({c} = 1 AND {total} = 1) AS only_cause,
  count(*) FILTER ({total} = 0) AS kept_rows FROM (SELECT {flags} FROM {table})""" for c, _ in fields]
    return " UNION ALL ".join(parts)


CLEANING_LOSSES_SQL = _losses_sql()
