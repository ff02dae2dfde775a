"""Jobs over the multi-wave ageing survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..core import scratch_path
from ..functions.scalar import parse_top_coded as parse_coded
from ..operators.aggregates import check_unique_key as unique_key_report
from ..operators.association import (
    align,
    alignment_table,
    positional_mean,
    score_matrix,
)
from ..operators.association import categorical_association as cat_assoc
from ..operators.association import cross_association as cross_assoc
from ..operators.cleaning import drop_blank_rows as drop_blank
from ..operators.features import double_columns, level_report, split_columns, string_columns
from ..operators.sampling import sample_one_per_group as one_per_group
from ..sources.schemas import SURVEY_WAVES
from ..sources.tables import ingest, read_table, table_path
from .columns import SURVEY_LEFT, SURVEY_RIGHT, TOP_CODED_LABEL, TOP_CODED_VALUE
from .risk import _levels_sql


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_waves")


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treat '' as missing and drop every survey row with a missing value."""
    out = drop_blank(_survey(spark, tables_dir))
    return out.select("hhidpn", "wave", "raedyrs", "mstat", "shlt", "bmi", "cogtot")


_STRINGS = [f.name for f in SURVEY_WAVES.fields if isinstance(f.dataType, T.StringType)]
_SURVEY_DOUBLES = [f.name for f in SURVEY_WAVES.fields if isinstance(f.dataType, T.DoubleType)]
DROP_BLANK_SQL = f"""
SELECT hhidpn, wave, raedyrs, mstat, shlt, bmi, cogtot FROM survey_waves
WHERE {" AND ".join(f"{f.name} IS NOT NULL" for f in SURVEY_WAVES.fields)}
  AND {" AND ".join(f"{c} <> ''" for c in _STRINGS)}
  AND {" AND ".join(f"NOT isnan({c})" for c in _SURVEY_DOUBLES)}
"""


def auto_dummy_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dummy levels of every string survey column except education ('' is missing)."""
    survey = _survey(spark, tables_dir)
    return level_report(survey, string_columns(survey, exclude=["raedyrs"]), blank_is_missing=True)


AUTO_DUMMY_SQL = _levels_sql(
    "survey_waves", [c for c in _STRINGS if c != "raedyrs"], set(), blank_missing=True
)


def vertical_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded split of the survey's double columns into two halves."""
    return split_columns(spark, double_columns(_survey(spark, tables_dir)), seed=42)


def parse_top_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of education with the top-coded label read as 17, and the cap flag."""
    parsed = parse_coded("raedyrs", TOP_CODED_LABEL, TOP_CODED_VALUE, TOP_CODED_VALUE)
    return _survey(spark, tables_dir).select(
        "hhidpn", "wave", "raedyrs", parsed["years"].alias("years"),
        parsed["top_coded"].alias("top_coded"),
    )


PARSE_TOP_CODED_SQL = """
WITH v AS (
  SELECT hhidpn, wave, raedyrs,
    CASE WHEN raedyrs IS NULL OR raedyrs = '' THEN NULL
         WHEN raedyrs = '17.17+ yrs' THEN 17
         ELSE CAST(raedyrs AS INTEGER) END AS years
  FROM survey_waves
)
SELECT hhidpn, wave, raedyrs, years, years >= 17 AS top_coded FROM v
"""


def sample_one_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole survey row per person, chosen uniformly with seed 42."""
    out = one_per_group(_survey(spark, tables_dir), "hhidpn", seed=42)
    return out.select("hhidpn", "wave", "mstat", "bmi")


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether (hhidpn, wave) occurs more than once in the survey."""
    return unique_key_report(_survey(spark, tables_dir), ["hhidpn", "wave"])


CHECK_UNIQUE_KEY_SQL = """
WITH k AS (SELECT hhidpn, wave, count(*) AS c FROM survey_waves GROUP BY hhidpn, wave)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
  CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_keys,
  count(*) FILTER (WHERE c > 1) > 0 AS has_repeats
FROM k
"""


def ingest_survey_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the declared schema, turn NaN into null and write a typed table."""
    out = ingest(spark, table_path(tables_dir, "survey_waves"), SURVEY_WAVES,
                 scratch_path(spark, "survey_waves"))
    return out.select("hhidpn", "wave", "raedyrs", "mstat", "bmi")


INGEST_SURVEY_SQL = """
SELECT hhidpn, wave, raedyrs, mstat, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi
FROM survey_waves
"""


def cross_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|Pearson r| of every left and right survey measure over complete rows."""
    return cross_assoc(_survey(spark, tables_dir), SURVEY_LEFT, SURVEY_RIGHT)


_CROSS = "\n  UNION ALL ".join(
    f"SELECT '{a}' AS left_col, '{b}' AS right_col, "
    f"CASE WHEN count(*) < 2 OR min({a}) = max({a}) OR min({b}) = max({b}) THEN 0.0 "
    f"ELSE least(abs(corr({a}, {b})), 1.0) END AS score, count(*) AS n FROM ok"
    for a in SURVEY_LEFT for b in SURVEY_RIGHT
)
CROSS_ASSOCIATION_SQL = f"""
WITH ok AS (
  SELECT * FROM survey_waves
  WHERE {" AND ".join(f"isfinite({c})" for c in SURVEY_LEFT + SURVEY_RIGHT)}
)
SELECT left_col, right_col, coalesce(score, 0.0) AS score, CAST(n AS BIGINT) AS n FROM (
  {_CROSS}
)
"""


def _alignment(spark: SparkSession, tables_dir: str):
    scores = cross_association(spark, tables_dir)
    mat = score_matrix(scores, SURVEY_LEFT, SURVEY_RIGHT)
    return mat, align(mat, SURVEY_LEFT, SURVEY_RIGHT)


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one pairing of right with left measures maximising the total score."""
    _, al = _alignment(spark, tables_dir)
    return alignment_table(spark, al, SURVEY_LEFT)


def alignment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of equal positions before and after the alignment."""
    mat, al = _alignment(spark, tables_dir)
    width = min(len(SURVEY_LEFT), len(SURVEY_RIGHT))
    rows = [
        ("before", positional_mean(mat, SURVEY_LEFT, SURVEY_RIGHT, SURVEY_RIGHT), width),
        ("after", positional_mean(mat, SURVEY_LEFT, SURVEY_RIGHT, al.order), width),
    ]
    return spark.createDataFrame(rows, "stage string, mean_score double, width int")


# String survey columns scored against the right measures.
CATEGORICAL_LEFT = ["gender", "smokev", "hibp", "diab"]


def categorical_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic association of coded survey answers with the right measures."""
    pairs = [(s, x) for s in CATEGORICAL_LEFT for x in SURVEY_RIGHT]
    return cat_assoc(_survey(spark, tables_dir), pairs)
