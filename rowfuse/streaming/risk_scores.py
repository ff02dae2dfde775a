"""Scoring rows as they arrive, with a scaling and a model saved beforehand.

A row's score depends on the row and the saved model alone. The file sink records
which files belong to finished batches, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import all_finite, qcol
from ..operators.features import fit_standardizer
from ..operators.stats import l1_logistic

MODEL_SCHEMA = "term string, mean double, deviation double, coefficient double"
INTERCEPT = "const"


def save_model(rows: DataFrame, features: list[str], label: str, path: str) -> None:
    """Fit an L1 logistic model on z-scored features and write both to ``path``."""
    complete = rows.filter(all_finite(features) & qcol(label).isNotNull())
    scaled = fit_standardizer(complete, features).transform(complete)
    weights, terms, _, _ = l1_logistic(scaled, features, label, c=1.0)
    stats = complete.agg(*[F.struct(F.avg(qcol(c)), F.stddev_pop(qcol(c))).alias(c) for c in features]).first()
    by_term = dict(zip(terms, map(float, weights)))
    model = [(c, *map(float, stats[c]), by_term.pop(c)) for c in features]
    model += [(INTERCEPT, 0.0, 1.0, value) for value in by_term.values()]
    rows.sparkSession.createDataFrame(model, MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_score(spark: SparkSession, path: str) -> Column:
    """The saved model as a column: the probability of class 1, null for incomplete rows."""
    model = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()  # one row per feature
    logit, features = F.lit(0.0), []
    for r in sorted(model, key=lambda r: r["term"]):
        if r["term"] == INTERCEPT:
            logit = logit + F.lit(r["coefficient"])
        else:
            features.append(r["term"])
            if r["deviation"] > 0:  # a constant feature tells nothing
                z = (qcol(r["term"]) - F.lit(r["mean"])) / F.lit(r["deviation"])
                logit = logit + z * F.lit(r["coefficient"])
    return F.when(all_finite(features), F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))


def score_stream(spark: SparkSession, source: str, schema: T.StructType, model: str, keep: list[str],
                 target: str, checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Append scores of all rows now in ``source`` that are not yet in ``target``; return the table."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    rows.select(*keep, load_score(spark, model).alias("score")).writeStream.format("parquet").option(
        "path", target).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(target)
