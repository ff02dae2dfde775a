"""Evaluation of scored rows: AUC, confusion counts, reports and errors.

Scored rows are (group keys..., score, label). AUC is exact (ties count
half): rows are reduced to one row per (group, score) with positive and
negative counts, a distributed running sum gives the negatives below each
score, and one grouped aggregate finishes the Mann-Whitney sum, so no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..core import with_running_totals

CANDIDATE_ORDER = ["lasso", "elastic_net", "svm", "boosting", "mlp"]


def unique_labels(patients: DataFrame, key: str, label: str) -> DataFrame:
    """One label per key; keys seen with two different labels are dropped."""
    return (
        patients.select(key, label)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_k"), F.first(label).alias("label"))
        .filter(F.col("_k") == 1)
        .select(key, "label")
    )


def labelled_scores(scores: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Distinct score rows with a non-null score joined to their label."""
    return scores.filter(F.col("score").isNotNull()).distinct().join(labels, key)


def auc_by_group(scored: DataFrame, groups: list[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Exact ROC AUC per group with ties counting half; null if a class is absent.

    Returns groups..., auc, positives, negatives.
    """
    per_score = scored.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("_neg"),
    )
    ranked = with_running_totals(per_score, [*groups, score], {"_below": "_neg"})
    out = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("P"),
        F.sum("_neg").alias("N"),
        F.sum(F.col("_pos") * F.col("_below")).alias("_s1"),
        F.min("_below").alias("_start"),
        F.sum(F.col("_pos") * F.col("_neg")).alias("_ties"),
    )
    num = F.col("_s1") - F.col("_start") * F.col("P") + F.col("_ties") / F.lit(2.0)
    return out.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), num / (F.col("P") * F.col("N"))).alias("auc"),
        F.col("P").cast("long").alias("positives"),
        F.col("N").cast("long").alias("negatives"),
    )


def confusion_counts(scored: DataFrame, group: str, threshold: float = 0.5) -> DataFrame:
    """Counts of (actual, predicted) per group, all four cells present."""
    pred = F.when(F.col("score") > F.lit(threshold), 1).otherwise(0)
    counts = scored.groupBy(group, F.col("label").cast("int").alias("actual"),
                            pred.alias("predicted")).agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = scored.select(group).distinct().select(group, F.explode(cells).alias("c")).select(
        group, "c.actual", "c.predicted"
    )
    return grid.join(counts, [group, "actual", "predicted"], "left").select(
        group, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(confusion: DataFrame, group: str) -> DataFrame:
    """Per class precision, recall, F1 and support, with accuracy and macro/weighted F1."""
    g = confusion.groupBy(group).agg(
        *[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count"))
                .otherwise(0)).alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)]
    )
    rows = []
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{o}{c}"), F.col(f"c{c}{o}")
        prec = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
        rec = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
        rows.append(F.struct(
            F.lit(c).alias("class_label"), prec.alias("precision"), rec.alias("recall"),
            (tp + fn).cast("long").alias("support"),
        ))
    per = g.select(group, "c00", "c01", "c10", "c11", F.explode(F.array(*rows)).alias("r")).select(
        group, "c00", "c01", "c10", "c11", "r.*"
    )
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall")),
        F.lit(0.0),
    )
    per = per.withColumn("f1", f1)
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    w = Window.partitionBy(group)
    return per.select(
        group, "class_label", "precision", "recall", "f1", "support",
        F.coalesce(F.try_divide((F.col("c00") + F.col("c11")).cast("double"), total.cast("double")),
                   F.lit(0.0)).alias("accuracy"),
        F.avg("f1").over(w).alias("macro_f1"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")).over(w),
                                F.sum("support").over(w).cast("double")), F.lit(0.0)).alias("weighted_f1"),
    )


def prediction_error(scored: DataFrame, group: str) -> DataFrame:
    """Mean squared error of score against label, and its root, per group."""
    err = F.pow(F.col("label").cast("double") - F.col("score"), 2)
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err).alias("mse")
    ).select(group, "rows", "mse", F.sqrt("mse").alias("rmse"))


def fold_auc(scored: DataFrame, model: str = "model", fold: str = "fold") -> DataFrame:
    """AUC per (model, fold) and the unweighted mean of a model's defined fold AUCs."""
    per = auc_by_group(scored, [model, fold])
    w = Window.partitionBy(model)
    return per.select(
        model, fold, "auc", (F.col("positives") + F.col("negatives")).alias("rows"),
        F.avg("auc").over(w).alias("mean_auc"),
    )


def select_best(fold_aucs: DataFrame, model: str = "model",
                order: list[str] | None = None) -> DataFrame:
    """Highest mean fold AUC; ties go to the earlier model in ``order``, then by name."""
    order = order or CANDIDATE_ORDER
    rank = F.lit(len(order))
    for idx in reversed(range(len(order))):
        rank = F.when(F.col(model) == F.lit(order[idx]), F.lit(idx)).otherwise(rank)
    per_model = fold_aucs.groupBy(model).agg(
        F.avg("auc").alias("mean_auc"), F.count("auc").cast("int").alias("folds")
    )
    return per_model.orderBy(
        F.col("mean_auc").desc_nulls_last(), rank.asc(), F.col(model).asc()
    ).limit(1)
