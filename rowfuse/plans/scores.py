"""Jobs over scores logged by earlier model runs, evaluated against patient labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import (
    auc_by_group,
    classification_report as report,
    confusion_counts,
    fold_auc as fold_auc_table,
    labelled_scores,
    prediction_error as errors,
    select_best,
    unique_labels,
)
from ..operators.sampling import stack_folds as stack
from ..sources.tables import read_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = unique_labels(read_table(spark, tables_dir, "risk_patients"), "patient_id",
                           "heart_attack_risk")
    return labelled_scores(read_table(spark, tables_dir, "risk_scores"), labels, "patient_id")


# Scored rows shared by the SQL statements below: distinct logged scores with a
# non-null score, joined to the one label of each patient.
_SCORED_SQL = """
lab AS (
  SELECT patient_id, min(heart_attack_risk) AS label FROM (
    SELECT DISTINCT patient_id, heart_attack_risk FROM risk_patients
  ) GROUP BY patient_id HAVING count(*) = 1
),
scored AS (
  SELECT s.*, lab.label FROM (SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL) s
  JOIN lab USING (patient_id)
)"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each model's scores (ties count half)."""
    return auc_by_group(_scored(spark, tables_dir), ["model"])


def _auc_sql(groups: str) -> str:
    return f"""
pairs AS (
  SELECT {groups}, score,
    sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
    sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM scored GROUP BY {groups}, score
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM pairs
),
auc AS (
  SELECT {groups}, sum(pos) AS P, sum(neg) AS N,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN (sum(pos * below) + sum(pos * neg) / 2.0) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY {groups}
)"""


ROC_AUC_SQL = f"""
WITH {_SCORED_SQL},
{_auc_sql("model")}
SELECT model, auc, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives FROM auc
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted class (score > 0.5) per model, all four cells."""
    return confusion_counts(_scored(spark, tables_dir), "model")


CONFUSION_SQL = f"""
WITH {_SCORED_SQL},
grid AS (SELECT DISTINCT model, a.actual, p.predicted FROM scored,
         (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
cnt AS (SELECT model, label AS actual, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted,
        count(*) AS c FROM scored GROUP BY ALL)
SELECT g.model, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
  CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt USING (model, actual, predicted)
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per model and class at threshold 0.5."""
    return report(confusion_matrix(spark, tables_dir), "model")


REPORT_SQL = f"""
WITH cm AS ({CONFUSION_SQL}),
w AS (
  SELECT model,
    sum(CASE WHEN actual = 0 AND predicted = 0 THEN count ELSE 0 END) AS c00,
    sum(CASE WHEN actual = 0 AND predicted = 1 THEN count ELSE 0 END) AS c01,
    sum(CASE WHEN actual = 1 AND predicted = 0 THEN count ELSE 0 END) AS c10,
    sum(CASE WHEN actual = 1 AND predicted = 1 THEN count ELSE 0 END) AS c11
  FROM cm GROUP BY model
),
per AS (
  SELECT model, 0 AS class_label,
    coalesce(c00 / nullif(c00 + c10, 0), 0.0) AS precision,
    coalesce(c00 / nullif(c00 + c01, 0), 0.0) AS recall, c00 + c01 AS support,
    c00, c01, c10, c11 FROM w
  UNION ALL
  SELECT model, 1, coalesce(c11 / nullif(c11 + c01, 0), 0.0),
    coalesce(c11 / nullif(c11 + c10, 0), 0.0), c10 + c11, c00, c01, c10, c11 FROM w
),
f AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per
)
SELECT model, CAST(class_label AS INTEGER) AS class_label, precision, recall, f1,
  CAST(support AS BIGINT) AS support,
  coalesce((c00 + c11) / nullif(c00 + c01 + c10 + c11, 0), 0.0) AS accuracy,
  avg(f1) OVER (PARTITION BY model) AS macro_f1,
  coalesce(sum(f1 * support) OVER (PARTITION BY model) / nullif(sum(support) OVER (PARTITION BY model), 0), 0.0) AS weighted_f1
FROM f
"""


def prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error and its root of each model's scores against the labels."""
    return errors(_scored(spark, tables_dir), "model")


PREDICTION_ERROR_SQL = f"""
WITH {_SCORED_SQL}
SELECT model, CAST(count(*) AS BIGINT) AS rows, avg((label - score) * (label - score)) AS mse,
  sqrt(avg((label - score) * (label - score))) AS rmse
FROM scored GROUP BY model
"""


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC per model and fold, with each model's mean over its defined folds."""
    return fold_auc_table(_scored(spark, tables_dir))


FOLD_AUC_SQL = f"""
WITH {_SCORED_SQL},
{_auc_sql("model, fold")}
SELECT model, fold, auc, CAST(P + N AS BIGINT) AS rows,
  avg(auc) OVER (PARTITION BY model) AS mean_auc
FROM auc
"""


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model with the highest mean fold AUC (ties to the earlier candidate)."""
    return select_best(fold_auc(spark, tables_dir))


SELECT_BEST_SQL = f"""
WITH {_SCORED_SQL},
{_auc_sql("model, fold")},
m AS (SELECT model, avg(auc) AS mean_auc, CAST(count(auc) AS INTEGER) AS folds FROM auc GROUP BY model)
SELECT model, mean_auc, folds FROM m
ORDER BY mean_auc DESC NULLS LAST,
  CASE model WHEN 'lasso' THEN 0 WHEN 'elastic_net' THEN 1 WHEN 'svm' THEN 2
             WHEN 'boosting' THEN 3 WHEN 'mlp' THEN 4 ELSE 5 END, model
LIMIT 1
"""


def stack_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fold's test and training patients stacked into one table."""
    out = stack(read_table(spark, tables_dir, "risk_scores"), "patient_id", "fold")
    return out.select("fold", "role", "patient_id", "from_fold")


STACK_FOLDS_SQL = """
WITH pairs AS (SELECT DISTINCT patient_id, fold AS from_fold FROM risk_scores WHERE fold IS NOT NULL),
folds AS (SELECT DISTINCT from_fold AS fold FROM pairs)
SELECT f.fold, CASE WHEN f.fold = p.from_fold THEN 'test' ELSE 'train' END AS role,
  p.patient_id, p.from_fold
FROM folds f, pairs p
"""


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labelled score rows (model, fold, patient, score, label)."""
    return _scored(spark, tables_dir).select("patient_id", "model", "fold", "score",
                                             F.col("label").cast("int").alias("label"))
