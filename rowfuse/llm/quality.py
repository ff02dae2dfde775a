"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path in them becomes a
rule (a conjunction of comparisons), and an L1-penalised logistic regression
keeps the few rules that matter. The kept rules are compiled into one Spark
column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import keep, prepare_workers, read_table

# Byte classes whose shares are statistics, in the order of their codes from 1.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".,;:'\"()-",
    "exclaim": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
}
WORD_STATISTICS = ("log_words", "mean_word", "longest_word", "distinct_words", "top_word",
                   "repeated_next", "repeated_lines")
STATISTICS = tuple(f"{name}_share" for name in BYTE_CLASSES) + WORD_STATISTICS


def byte_shares(text: bytes) -> list[float]:
    """Share of the text's bytes in each of ``BYTE_CLASSES``."""
    counts = np.bincount(np.frombuffer(text.translate(_CLASS_OF_BYTE), dtype=np.uint8),
                         minlength=len(BYTE_CLASSES) + 1)
    return (counts[1:] / max(1, len(text))).tolist()


_CLASS_OF_BYTE = bytes(next((i for i, c in enumerate(BYTE_CLASSES.values(), 1) if b in c), 0)
                       for b in range(256))


def word_statistics(text: str) -> list[float]:
    """The values of ``WORD_STATISTICS``; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(WORD_STATISTICS)
    n, counts = len(words), Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [math.log(n), sum(map(len, words)) / n, float(max(map(len, counts))), len(counts) / n,
            max(counts.values()) / n, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines)]


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and one double column for each of ``STATISTICS``; null texts count as empty."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            values = np.array([byte_shares(t.encode("utf-8", "surrogatepass")) + word_statistics(t)
                               for t in texts], dtype=np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values[:, i]) for i in range(len(STATISTICS)))],
                names=["doc_id", *STATISTICS])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"doc_id {id_type}", *(f"{s} double" for s in STATISTICS)]))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule))


@dataclass(frozen=True)
class RuleModel:
    """Weights of rules; without any, every document gets the intercept's score."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the ``STATISTICS`` columns."""
        terms = [F.when(rule_column(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in self.weights.items()]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def tree_rules(description: str, statistics: tuple[str, ...]) -> set[Rule]:
    """Every path from the root of each tree, inner nodes included, as a rule.

    ``description`` is a tree ensemble's ``toDebugString``. Comparisons that a
    later one on the same statistic and side makes superfluous are dropped.
    """
    rules: set[Rule] = set()
    path: list[Condition] = []
    for line in description.splitlines():
        found = re.match(r"    ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, index, sign, threshold = found.groups()
            path[len(indent):] = [Condition(statistics[int(index)], sign == ">", float(threshold))]
            tightest = {(c.statistic, c.above): c for c in path}
            rules.add(tuple(tightest[k] for k in sorted(tightest)))
    return rules


def fit_rules(labelled: DataFrame, label_col: str, trees: int = 20, depth: int = 3,
              penalty: float = 0.001, passes: int = 60, seed: int = 42) -> RuleModel:
    """Fit a rule ensemble on rows that have ``STATISTICS`` and a 0/1 label.

    Rows with another label, or none, are ignored. If only one class is left,
    or no row, there is nothing to tell apart: the model has no rules, and its
    score is the share of label 1 (kept off 0 and 1), or 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), *STATISTICS).persist()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            share = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
            return RuleModel(math.log(share / (1 - share)), {})
        vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
        rules = sorted(tree_rules(forest.toDebugString, STATISTICS),
                       key=lambda r: [(c.statistic, c.above, c.threshold) for c in r])
        held = F.array(*(rule_column(r).cast("double") for r in rules))
        # The training rows are bounded: one partition spares each pass its scheduling.
        vectors = rows.select("label", array_to_vector(held).alias("features")).coalesce(1)
        lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=passes).fit(vectors)
        weights = lasso.coefficients.toArray()
        return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, weights) if w})
    finally:
        rows.unpersist()


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", training_rows: int = 50_000, folds: int = 5,
             threshold: float = 0.3) -> DataFrame:
    """Score every document with rules learned from the labelled ones.

    Returns ``(doc_id, held_out, score, predicted)``, one row per input row.
    Documents whose id, as text, has a CRC-32 divisible by ``folds`` are held
    out of training. Of the others that are labelled, training takes about
    ``training_rows`` at most, chosen by a hash of the id. Only the text is
    looked at; null and empty texts get a score like any other. A row with a
    null id has a null ``held_out`` and is never trained on.
    """
    stats = keep(text_statistics(docs, id_col, text_col).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0), "text-statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        F.col("label").isin(0, 1))
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    model = fit_rules(stats.where(~F.col("held_out") & chosen).join(known.where(chosen), "doc_id"), "label")
    return stats.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
