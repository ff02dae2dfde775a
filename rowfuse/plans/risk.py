"""Jobs over the patient risk table (the right side of a fusion)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import all_finite, scratch_path
from ..functions.scalar import split_pair
from ..operators.aggregates import covariance_matrix as covariance_long
from ..operators.aggregates import pooled_variance as pooled
from ..operators.cleaning import select_roles as roles
from ..operators.features import assemble_vectors as assemble
from ..operators.features import fit_standardizer, level_report
from ..operators.joins import attach_columns as attach
from ..operators.sampling import holdout_split as holdout
from ..operators.sampling import kfold_assign as kfold
from ..operators.sampling import resample_to_size as resample
from ..sources.schemas import RISK_PATIENTS
from ..sources.tables import ingest, read_csv, read_table, table_path, write_csv
from .columns import RISK_CATEGORICAL, RISK_ID_COLUMNS, RISK_LABEL, RISK_SCALED


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_patients")


def select_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the id and region columns and move the label, renamed, last."""
    out = roles(_patients(spark, tables_dir), RISK_ID_COLUMNS, RISK_LABEL, "label")
    return out.select("age", "sex", "cholesterol", "blood_pressure", "country", "label")


SELECT_ROLES_SQL = """
SELECT age, sex, cholesterol, blood_pressure, country, heart_attack_risk AS label
FROM risk_patients
"""


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score the nine risk features (population deviation) over complete rows."""
    rows = _patients(spark, tables_dir).filter(all_finite(RISK_SCALED))
    scaled = fit_standardizer(rows, RISK_SCALED).transform(rows)
    return scaled.select(*RISK_SCALED, "patient_id", "age", "sex", "heart_attack_risk")


_Z = ",\n  ".join(
    f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in RISK_SCALED
)
STANDARDIZE_SQL = f"""
SELECT
  {_Z},
  patient_id, age, sex, heart_attack_risk
FROM risk_patients
WHERE {" AND ".join(f"isfinite({c})" for c in RISK_SCALED)}
"""


def dummy_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted dummy levels of the risk table's categorical columns."""
    return level_report(_patients(spark, tables_dir), RISK_CATEGORICAL)


def _levels_sql(table: str, columns: list[str], numeric: set[str], blank_missing: bool) -> str:
    parts = []
    for k, c in enumerate(columns):
        key = f"CAST({c} AS DOUBLE)" if c in numeric else "NULL::DOUBLE"
        cond = f"{c} IS NOT NULL" + (f" AND {c} <> ''" if blank_missing else "")
        parts.append(
            f"SELECT {k} AS k, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, {key} AS num, "
            f"count(*) AS rows FROM {table} WHERE {cond} GROUP BY {c}"
        )
    union = "\n  UNION ALL ".join(parts)
    return f"""
WITH lv AS (
  {union}
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY k ORDER BY num, level) - 1 AS INTEGER) AS position
  FROM lv
), dummies AS (
  SELECT *, CASE WHEN position > 0
    THEN CAST(row_number() OVER (PARTITION BY position > 0 ORDER BY k, position) - 1 AS INTEGER) END AS oi
  FROM ranked
)
SELECT column_name, level, position, position = 0 AS is_baseline,
  CASE WHEN position > 0 THEN column_name || '_' || level END AS dummy_name,
  CASE WHEN position > 0 THEN oi END AS out_index, CAST(rows AS BIGINT) AS rows
FROM dummies
"""


DUMMY_LEVELS_SQL = _levels_sql(
    "risk_patients", RISK_CATEGORICAL,
    {"diabetes", "family_history", "smoking", "obesity", "alcohol_consumption",
     "previous_heart_problems", "medication_use"},
    blank_missing=False,
)


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the nine risk features of each complete row into ``array<float>``."""
    return assemble(_patients(spark, tables_dir), RISK_SCALED, "features", keep=["patient_id"])


ASSEMBLE_VECTORS_SQL = f"""
SELECT patient_id, [{", ".join(f"CAST({c} AS FLOAT)" for c in RISK_SCALED)}] AS features
FROM risk_patients
WHERE {" AND ".join(f"isfinite({c})" for c in RISK_SCALED)}
"""


def split_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 'systolic/diastolic' readings into integers and flag malformed ones."""
    df = _patients(spark, tables_dir)
    parts = split_pair("blood_pressure")
    return df.select(
        "patient_id", "blood_pressure", parts["first"].alias("systolic"),
        parts["second"].alias("diastolic"), parts["malformed"].alias("malformed"),
    )


def malformed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows whose blood pressure reading is malformed, reported apart."""
    return split_delimited(spark, tables_dir).filter(F.col("malformed"))


MALFORMED_READINGS_SQL = """
SELECT patient_id, blood_pressure, CAST(NULL AS INTEGER) AS systolic,
  CAST(NULL AS INTEGER) AS diastolic, true AS malformed
FROM risk_patients
WHERE blood_pressure IS NOT NULL AND NOT regexp_full_match(blood_pressure, '[0-9]+/[0-9]+')
"""


SPLIT_DELIMITED_SQL = """
SELECT patient_id, blood_pressure,
  CASE WHEN regexp_full_match(blood_pressure, '[0-9]+/[0-9]+')
       THEN TRY_CAST(split_part(blood_pressure, '/', 1) AS INTEGER) END AS systolic,
  CASE WHEN regexp_full_match(blood_pressure, '[0-9]+/[0-9]+')
       THEN TRY_CAST(split_part(blood_pressure, '/', 2) AS INTEGER) END AS diastolic,
  CASE WHEN blood_pressure IS NULL THEN false
       ELSE NOT coalesce(regexp_full_match(blood_pressure, '[0-9]+/[0-9]+'), false) END AS malformed
FROM risk_patients
"""


def covariance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample covariance of every pair of the nine risk features, long form."""
    return covariance_long(_patients(spark, tables_dir), RISK_SCALED)


_PAIRS = "\n  UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, covar_samp({a}, {b}) AS covariance, count(*) AS n FROM ok"
    for a in RISK_SCALED for b in RISK_SCALED
)
COVARIANCE_SQL = f"""
WITH ok AS (
  SELECT * FROM risk_patients WHERE {" AND ".join(f"isfinite({c})" for c in RISK_SCALED)}
)
SELECT col_a, col_b, covariance, CAST(n AS BIGINT) AS n FROM (
  {_PAIRS}
)
"""


def pooled_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of all cells of the nine risk features together."""
    return pooled(_patients(spark, tables_dir), RISK_SCALED)


POOLED_VARIANCE_SQL = f"""
WITH ok AS (
  SELECT * FROM risk_patients WHERE {" AND ".join(f"isfinite({c})" for c in RISK_SCALED)}
), cells AS (
  {" UNION ALL ".join(f"SELECT {c} AS v FROM ok" for c in RISK_SCALED)}
)
SELECT CAST(count(v) AS BIGINT) AS cells, avg(v) AS mean, var_pop(v) AS pooled_variance FROM cells
"""


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 75/25 split of distinct patients into 'train' and 'valid'."""
    return holdout(_patients(spark, tables_dir), "patient_id", 0.25, seed=42)


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded assignment of distinct patients to five folds of near-equal size."""
    return kfold(_patients(spark, tables_dir), "patient_id", k=5, seed=42)


def ingest_risk_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the declared schema, turn NaN into null and write a typed table."""
    out = ingest(spark, table_path(tables_dir, "risk_patients"), RISK_PATIENTS,
                 scratch_path(spark, "risk_patients"))
    return out.select("patient_id", "blood_pressure", "income", "bmi", "exercise_hours_per_week",
                      "heart_attack_risk")


INGEST_RISK_SQL = """
SELECT patient_id, blood_pressure,
  CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
  CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
  CASE WHEN isnan(exercise_hours_per_week) THEN NULL ELSE exercise_hours_per_week END AS exercise_hours_per_week,
  heart_attack_risk
FROM risk_patients
"""


def export_risk_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the risk table as a headed CSV folder, overwriting, and read it back."""
    df = _patients(spark, tables_dir)
    path = scratch_path(spark, "risk_patients-csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    return back.select("patient_id", "diet", "country", "blood_pressure", "income", "heart_attack_risk")


EXPORT_RISK_SQL = """
SELECT patient_id, diet, country, blood_pressure, income, heart_attack_risk FROM risk_patients
"""


def attach_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach each patient's label and age to the logged scores by patient id."""
    scores = read_table(spark, tables_dir, "risk_scores")
    out = attach(scores, _patients(spark, tables_dir), "patient_id", ["heart_attack_risk", "age"])
    return out.select("patient_id", "model", "fold", "score", "heart_attack_risk", "age")


ATTACH_COLUMNS_SQL = """
SELECT s.patient_id, s.model, s.fold, s.score, p.heart_attack_risk, p.age
FROM risk_scores s
LEFT JOIN (SELECT DISTINCT * FROM risk_patients) p ON s.patient_id = p.patient_id
"""


def resample_to_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw as many patient rows, with replacement, as the panel has persons."""
    n = read_table(spark, tables_dir, "spend_panel").select("zper").distinct().count()
    out = resample(_patients(spark, tables_dir), n, seed=42)
    return out.select("draw", "patient_id", "age", "heart_attack_risk")
