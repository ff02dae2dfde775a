"""Keyless fusion jobs: embed two tables, match their rows and analyse the result.

``fuse`` runs the whole chain on any two prepared tables: resample the
right table to the left's size, align its columns to the left's by
association over position-paired rows, train one autoencoder per side (or
one for both), embed every row, match rows one-to-one greedily, and attach
the right side's columns through the matched right row.

The fusion of the spending panel with the patients is fitted once and saved:
scaling, levels, column order, encoders and the scored patients. Every job on
it loads the saved model, and so can a later run that brings new persons.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core import checkpoint, qcol, scratch_path, with_ordinal, work_dir
from ..operators.association import align, positional_mean
from ..operators.cleaning import drop_nonfinite_rows
from ..operators.embedding import (
    EMBEDDING,
    RowEncoder,
    reconstruction_report,
    train_row_encoder,
    train_shared_encoder,
)
from ..operators.features import DummyEncoding, Standardizer, fit_standardizer
from ..operators.matching import greedy_match
from ..operators.metrics import auc_by_group, classification_report, confusion_counts
from ..operators.models import CANDIDATES, best_candidate, cross_validate, ensemble_score
from ..operators.moments import moments_of
from ..operators.sampling import kfold_assign, resample_to_size
from ..operators.stats import l1_logistic, ols_from_moments, ols_table
from ..sources.tables import read_table, table_path
from .prepare import (
    PanelPreparation,
    Prepared,
    clean_cross_section,
    collapse_persons,
    fit_cross_section,
    fit_panel,
    prepare_panel_table,
    prepare_survey_table,
)


@dataclass
class FusionModel:
    """What a fusion learns from its two tables: the columns' order and row encoders.

    ``before`` and ``after`` are the mean associations of columns at equal places
    in the tables' own order and in that of the encoders.
    """

    left_id: str
    right_id: str
    before: float
    after: float
    left_encoder: RowEncoder
    right_encoder: RowEncoder

    def left_vectors(self, left: DataFrame) -> DataFrame:
        """Embedded left rows, ``vec_id`` numbering them by id; written, so that runs share them."""
        columns = [qcol(c) for c in self.left_encoder.features]
        numbered = with_ordinal(left.select(qcol(self.left_id), *columns), [self.left_id], "vec_id")
        return checkpoint(self.left_encoder.encode(numbered, [self.left_id, "vec_id"]))

    def right_vectors(self, sample: DataFrame) -> DataFrame:
        """Embedded right rows; ``draw`` numbers them."""
        return checkpoint(self.right_encoder.encode(sample.withColumn("vec_id", F.col("draw")),
                                                    [self.right_id, "vec_id"]))

    def match(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """One-to-one matches of embedded rows: left id, draw, right_row_id, matched_index, distance."""
        return self.name_rows(greedy_match(left, right, order_cols=[], dim=EMBEDDING).matches, left, right)

    def name_rows(self, matches: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            matches.join(left.select(F.col("vec_id").alias("left_vec_id"), qcol(self.left_id)), "left_vec_id")
            .join(right.select(F.col("vec_id").alias("right_vec_id"),
                               qcol(self.right_id).alias("right_row_id")), "right_vec_id")
            .select(qcol(self.left_id), F.col("right_vec_id").alias("draw"), "right_row_id", "matched_index",
                    "distance")
        )


@dataclass
class Fusion:
    matched: DataFrame        # left id, draw, right row id, matched_index, distance
    model: FusionModel


def association_matrix(left: DataFrame, right: DataFrame, left_id: str, right_order: str,
                       left_cols: list[str], right_cols: list[str]) -> np.ndarray:
    """|Pearson r| of every left/right column pair over rows paired by position."""
    lpos = with_ordinal(left.select(qcol(left_id), *[qcol(c) for c in left_cols]), [left_id], "_pos")
    rpos = with_ordinal(right.select(qcol(right_order), *[qcol(c) for c in right_cols]),
                        [right_order], "_pos")
    ln = [f"l{i}" for i in range(len(left_cols))]
    rn = [f"r{i}" for i in range(len(right_cols))]
    paired = lpos.select("_pos", *[qcol(c).alias(a) for c, a in zip(left_cols, ln)]).join(
        rpos.select("_pos", *[qcol(c).alias(a) for c, a in zip(right_cols, rn)]), "_pos")
    mom = moments_of(paired.select(*ln, *rn).na.drop(), ln + rn)
    if mom is None:
        return np.zeros((len(left_cols), len(right_cols)))
    corr = mom.correlation()
    return np.abs(corr[: len(ln), len(ln):])


def learn_fusion(left: DataFrame, left_id: str, left_features: list[str],
                 right: DataFrame, right_id: str, right_features: list[str], sample: DataFrame,
                 seed: int = 42, encoder_options: dict | None = None, shared: bool = False) -> FusionModel:
    """Align the right columns to the left ones and train an encoder per side, or one for both."""
    opts = encoder_options or {}
    mat = association_matrix(left, sample, left_id, "draw", left_features, right_features)
    order = align(mat, left_features, right_features).order
    if shared:
        encoders = train_shared_encoder(left, left_id, left_features, right, right_id, order, seed, **opts)[:2]
    else:
        # The two encoders are independent jobs; train them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            sides = [(left, left_id, left_features), (right, right_id, order)]
            encoders = list(pool.map(lambda side: train_row_encoder(*side, seed, **opts).encoder, sides))
    return FusionModel(left_id, right_id, positional_mean(mat, left_features, right_features, right_features),
                       positional_mean(mat, left_features, right_features, order), *encoders)


def fuse(
    left: DataFrame, left_id: str, left_features: list[str],
    right: DataFrame, right_id: str, right_features: list[str],
    seed: int = 42, resample: bool = True, encoder_options: dict | None = None, shared: bool = False,
) -> Fusion:
    """Keyless fusion of ``left`` and ``right`` (see module docstring)."""
    if resample:
        sample = resample_to_size(right, left.count(), seed, order_cols=[right_id])
    else:
        sample = with_ordinal(right, [right_id], "draw")
    sample = checkpoint(sample)
    model = learn_fusion(left, left_id, left_features, right, right_id, right_features, sample, seed,
                         encoder_options, shared)
    return Fusion(model.match(model.left_vectors(left), model.right_vectors(sample)), model)


# ---------------------------------------------------------------------------
# The spending-panel / risk-table fusion.

# Right-hand columns borrowed into the augmented regression (with the risk score).
BORROWED = [
    "age", "log_income", "stress_level", "sedentary_hours_per_day", "obesity_1", "cholesterol",
    "previous_heart_problems_1", "physical_activity_days_per_week", "medication_use_1",
    "sleep_hours_per_day",
]


def risk_side(spark: SparkSession, tables_dir: str, candidates: list[str] | None = None,
              seed: int = 42) -> Prepared:
    """Prepared risk rows with the winning candidate's ensemble score as a feature."""
    cleaned, _ = clean_cross_section(read_table(spark, tables_dir, "risk_patients"))
    cleaned = cleaned.dropDuplicates(["patient_id"]).persist()
    folds = kfold_assign(cleaned, "patient_id", k=5, seed=seed)
    cv = cross_validate(cleaned, folds, "patient_id", fit_cross_section, candidates or list(CANDIDATES),
                        "label", seed)
    winner = best_candidate(cv)
    scored = ensemble_score(cleaned, cv.models[winner], "patient_id", "risk_score")
    prep = fit_cross_section(cleaned)
    data = prep.transform(scored)
    features = prep.features + ["risk_score"]
    return Prepared(data.select("patient_id", *[qcol(c) for c in features], "label"),
                    "patient_id", features, ["label"], prep.scaler, prep.encoding)


@dataclass
class PanelRiskModel:
    """A fitted fusion of panel persons with patients.

    ``patients`` holds the prepared patients: patient_id, features with the risk score, and label.
    """

    preparation: PanelPreparation
    patients: DataFrame
    fusion: FusionModel

    def save(self, path: str) -> None:
        """Write the model into an empty folder; its description comes last and marks it whole."""
        spark = self.patients.sparkSession
        self.patients.write.parquet(f"{path}/patients")
        self.fusion.left_encoder.save(spark, f"{path}/left")
        self.fusion.right_encoder.save(spark, f"{path}/right")
        state = {"scaler": asdict(self.preparation.scaler), "encoding": asdict(self.preparation.encoding),
                 "fusion": [self.fusion.left_id, self.fusion.right_id, self.fusion.before, self.fusion.after]}
        spark.createDataFrame([(json.dumps(state),)], "state string").write.parquet(f"{path}/state")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PanelRiskModel":
        state = json.loads(spark.read.parquet(f"{path}/state").first()[0])
        return PanelRiskModel(
            PanelPreparation(Standardizer(**state["scaler"]), DummyEncoding(**state["encoding"])),
            spark.read.parquet(f"{path}/patients"),
            FusionModel(*state["fusion"], *[RowEncoder.load(spark, f"{path}/{side}") for side in ("left", "right")]))

    def fuse(self, persons: DataFrame, seed: int = 42, always: bool = False) -> DataFrame:
        """Match prepared persons with as many patients, drawn anew by ``seed``; see ``resample_to_size``."""
        return self.fusion.match(self.fusion.left_vectors(persons), self.draw_patients(persons.count(), seed, always))

    def draw_patients(self, n: int, seed: int = 42, always: bool = False) -> DataFrame:
        """Embedded patients, ``n`` of them."""
        return self.fusion.right_vectors(resample_to_size(self.patients, n, seed, ["patient_id"], always))


def fit_panel_risk(persons: DataFrame, patients: DataFrame, seed: int = 42,
                   encoder_options: dict | None = None) -> PanelRiskModel:
    """Fit the fusion of collapsed persons with prepared patients."""
    prep = fit_panel(persons)
    left = prep.transform(persons)
    features = [c for c in patients.columns if c not in ("patient_id", "label")]
    sample = checkpoint(resample_to_size(patients, persons.count(), seed, order_cols=["patient_id"]))
    fusion = learn_fusion(left, "zper", prep.features, patients, "patient_id", features, sample, seed, encoder_options)
    return PanelRiskModel(prep, patients, fusion)


def clean_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person with usable rows; written, as every step of a fusion reads them."""
    return checkpoint(collapse_persons(drop_nonfinite_rows(read_table(spark, tables_dir, "spend_panel"))))


def _versioned_folder(spark: SparkSession, tables_dir: str, label: str, names: list[str]) -> str:
    """A folder of the working folder named for the tables' files, their sizes and times of change."""
    files = None
    for name in names:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
            table_path(tables_dir, name)).select("path", "length", "modificationTime")
        files = listed if files is None else files.unionAll(listed)
    version = files.agg(F.bit_xor(F.xxhash64("*"))).first()[0]
    return f"{work_dir(spark)}/{label}-{version & (1 << 64) - 1:016x}"


def _load_or(load, make):
    """What ``load`` reads, or what ``make`` returns where nothing has been saved yet."""
    try:
        return load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return make()


def scored_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared patients with their risk score, saved when first asked for."""
    path = _versioned_folder(spark, tables_dir, "patients", ["risk_patients"])

    def make() -> DataFrame:
        risk_side(spark, tables_dir).data.write.parquet(path)
        return spark.read.parquet(path)

    return _load_or(lambda: spark.read.parquet(path), make)


def saved_panel_risk(spark: SparkSession, tables_dir: str, persons: DataFrame) -> PanelRiskModel:
    """The fusion of all ``persons`` of these tables, fitted and saved when first asked for."""
    path = _versioned_folder(spark, tables_dir, "panel-risk", ["spend_panel", "risk_patients"])

    def make() -> PanelRiskModel:
        fit_panel_risk(persons, scored_patients(spark, tables_dir)).save(path)
        return PanelRiskModel.load(spark, path)

    return _load_or(lambda: PanelRiskModel.load(spark, path), make)


def fuse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match every person of the panel to a distinct resampled patient and attach
    the patient's label and risk score."""
    persons = clean_persons(spark, tables_dir)
    model = saved_panel_risk(spark, tables_dir, persons)
    patients = model.patients.select(F.col("patient_id").alias("right_row_id"), "label", "risk_score")
    return model.fuse(model.preparation.transform(persons)).join(patients, "right_row_id").select(
        "zper", "draw", F.col("right_row_id").alias("patient_id"), "matched_index", "distance",
        F.col("label").alias("heart_attack_risk"), "risk_score",
    )


REGRESSION_TARGETS = ["log_total", "log_component"]


def with_borrowed(persons: DataFrame, matched: DataFrame, patients: DataFrame) -> tuple[DataFrame, list[str]]:
    """Persons with the columns borrowed from their matched patients, and those columns' names."""
    borrowed = BORROWED + ["risk_score"]
    missing = [c for c in borrowed if c not in patients.columns]
    if missing:
        raise ValueError(f"columns to borrow are missing from the right table: {missing}")
    right = patients.select(F.col("patient_id").alias("right_row_id"), *[qcol(c).alias(f"r_{c}") for c in borrowed])
    names = [f"r_{c}" for c in borrowed]
    return matched.select("zper", "right_row_id").join(right, "right_row_id").join(persons, "zper"), names


def regress_matched(model: PanelRiskModel, persons: DataFrame, matched: DataFrame) -> DataFrame:
    """Least squares of each left target on left features and borrowed right columns."""
    data, borrowed = with_borrowed(persons, matched, model.patients)
    feats = model.preparation.features + borrowed
    # One pass serves both targets.
    found = moments_of(data.select(*[qcol(c) for c in feats + REGRESSION_TARGETS]), feats + REGRESSION_TARGETS)
    out = None
    for target in REGRESSION_TARGETS:
        table = ols_table(data.sparkSession, ols_from_moments(found, feats, target), ["const"] + feats).select(
            F.lit(target).alias("target"), "*")
        out = table if out is None else out.unionByName(table)
    return out


def augmented_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of each left target on left features plus borrowed right
    columns and the risk score, over all matched rows (in-sample)."""
    persons = clean_persons(spark, tables_dir)
    model = saved_panel_risk(spark, tables_dir, persons)
    prepared = model.preparation.transform(persons)
    return regress_matched(model, prepared, model.fuse(prepared))


def fusion_uncertainty(spark: SparkSession, tables_dir: str, runs: int = 5) -> DataFrame:
    """How far the augmented regression depends on which patients were drawn and matched.

    Every run draws the patients anew, matches and regresses; columns, encoders and risk
    score are those of the saved fusion. Estimates are pooled by Rubin's rules from the
    table that holds those of every run.
    """
    persons = clean_persons(spark, tables_dir)
    model = saved_panel_risk(spark, tables_dir, persons)
    prepared = model.preparation.transform(persons)
    left, n = model.fusion.left_vectors(prepared), persons.count()
    path = scratch_path(spark, "fusion-runs")

    def one_run(run: int) -> None:
        matched = model.fusion.match(left, model.draw_patients(n, 42 + run, always=True))
        regress_matched(model, prepared, matched).write.parquet(f"{path}/run={run}")

    with ThreadPoolExecutor(max_workers=runs) as pool:
        list(pool.map(one_run, range(runs)))
    within, between = F.avg(F.col("std_error") * F.col("std_error")), F.var_samp("estimate")
    return spark.read.parquet(path).groupBy("target", "term").agg(
        F.avg("estimate").alias("estimate"), within.alias("within_var"), between.alias("between_var"),
        F.sqrt(within + F.lit(1.0 + 1.0 / runs) * between).alias("std_error"), F.first("n").alias("n"))


def train_row_encoders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train one autoencoder per prepared table, save the weights and return
    the per-step training loss of both."""
    left = prepare_panel_table(read_table(spark, tables_dir, "spend_panel"))
    cleaned, _ = clean_cross_section(read_table(spark, tables_dir, "risk_patients"))
    prep = fit_cross_section(cleaned)
    right_data = prep.transform(cleaned.dropDuplicates(["patient_id"]))

    def train_side(side, df, rid, feats):
        tr = train_row_encoder(df, rid, feats)
        tr.encoder.save(spark, scratch_path(spark, f"encoder-{side}"))
        return tr.losses.select(F.lit(side).alias("side"), "round", "shard", "step", "loss")

    sides = [("left", left.data, "zper", left.features),
             ("right", right_data, "patient_id", prep.features)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        left_losses, right_losses = pool.map(lambda a: train_side(*a), sides)
    return left_losses.unionAll(right_losses)


def encode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a 40-value embedding to every prepared row with saved encoder weights."""
    left = prepare_panel_table(read_table(spark, tables_dir, "spend_panel"))
    cleaned, _ = clean_cross_section(read_table(spark, tables_dir, "risk_patients"))
    prep = fit_cross_section(cleaned)
    right_data = prep.transform(cleaned)
    def encode_side(side, df, rid, feats):
        path = scratch_path(spark, f"encoder-{side}")
        train_row_encoder(df, rid, feats).encoder.save(spark, path)
        enc = RowEncoder.load(spark, path)
        return enc.encode(df.select(qcol(rid).cast("string").alias("row_id"), *[qcol(c) for c in feats]),
                          ["row_id"]).select(F.lit(side).alias("side"), "row_id", "encoded_vector")

    sides = [("left", left.data, "zper", left.features),
             ("right", right_data, "patient_id", prep.features)]
    with ThreadPoolExecutor(max_workers=2) as pool:
        left_part, right_part = pool.map(lambda a: encode_side(*a), sides)
    return left_part.unionByName(right_part)


def reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows of both tables beside their reconstruction, with error per feature."""
    panel = prepare_panel_table(read_table(spark, tables_dir, "spend_panel"))
    cleaned, _ = clean_cross_section(read_table(spark, tables_dir, "risk_patients"))
    prep = fit_cross_section(cleaned)
    patients = prep.transform(cleaned.dropDuplicates(["patient_id"]))

    def report(side: str, data: DataFrame, row_id: str, features: list[str]) -> DataFrame:
        data = data.select(qcol(row_id).cast("string").alias("row_id"), *[qcol(c) for c in features])
        training = train_row_encoder(data, "row_id", features)
        held_out = data.join(training.roles.filter(F.col("role") == "valid"), "row_id")
        return reconstruction_report(training.encoder, held_out, "row_id").select(F.lit(side).alias("side"), "*")

    return report("left", panel.data, "zper", panel.features).unionAll(
        report("right", patients, "patient_id", prep.features))


def split_and_rematch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split survey columns into halves, fuse them back without the key and report the
    share of rows rejoined to their true partner, with separate encoders and a shared one."""
    halves = prepare_survey_table(read_table(spark, tables_dir, "survey_waves"))
    # Measures are on very different scales (assets against counts); z-score
    # every feature so no single column dominates the embeddings.
    feats = halves.left + halves.right
    data = checkpoint(fit_standardizer(halves.prepared.data, feats).transform(halves.prepared.data))
    left = data.select("hhidpn", *[qcol(c) for c in halves.left])
    # The right half is reordered by a seeded hash so position cannot reveal the partner.
    right = data.select(F.xxhash64(F.lit(7), F.col("hhidpn")).alias("right_key"), *[qcol(c) for c in halves.right])
    n = data.count()
    reports = []
    for encoder in ("separate", "shared"):
        fusion = fuse(left, "hhidpn", halves.left, right, "right_key", halves.right, resample=False,
                      shared=encoder == "shared")
        true_pair = F.col("right_row_id") == F.xxhash64(F.lit(7), F.col("hhidpn"))
        reports.append(fusion.matched.agg(
            F.lit(encoder).alias("encoder"), F.lit(n).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("matched"), F.count_if(true_pair).alias("correct"),
            (F.count_if(true_pair) / n).alias("recovery_rate"), F.lit(1.0 / n).alias("chance_rate"),
            F.avg("distance").alias("mean_distance"), F.lit(fusion.model.before).alias("alignment_before"),
            F.lit(fusion.model.after).alias("alignment_after")))
    return reports[0].unionAll(reports[1])


def baseline_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On the prepared panel: L1 logistic of inpatient spend among spenders, with its
    in-sample report, and least squares of log spend on the two subpopulations.

    One row per model, ``part`` and ``name``: coefficients with standard errors where they
    exist, the fit (auc, accuracy or r_squared), the four counts as ``actual_predicted`` and
    precision, recall and F1 per class.
    """
    left = prepare_panel_table(read_table(spark, tables_dir, "spend_panel"))
    data = left.data.persist()
    feats = left.features
    spenders = data.filter(F.col("any_spend") == 1)
    model = "part_spend"
    coefs, terms, fitted, n = l1_logistic(spenders, feats, model, c=1.0)
    scored = fitted.select(F.lit(model).alias("g"), "score", F.col(model).alias("label")).persist()
    rows = [(model, "coefficient", t, float(c), None, int(n)) for t, c in zip(terms, coefs)]
    rows.append((model, "fit", "auc", auc_by_group(scored, ["g"]).first()["auc"], None, int(n)))
    counts = confusion_counts(scored, "g")
    rows += [(model, "confusion", f"{r['actual']}_{r['predicted']}", float(r["count"]), None, int(n))
             for r in counts.collect()]
    report = classification_report(counts, "g").collect()
    rows += [(model, "fit", "accuracy", r["accuracy"], None, int(n)) for r in report[:1]]
    rows += [(model, "report", f"{measure}_{r['class_label']}", r[measure], None, int(r["support"]))
             for r in report for measure in ("precision", "recall", "f1")]
    for target, flag in (("log_total", "other_only"), ("log_component", "part_spend")):
        cols = feats + [target]
        mom = moments_of(data.filter(F.col(flag) == 1).select(*[qcol(c) for c in cols]), cols)
        fit = ols_from_moments(mom, feats, target)
        if fit is None:
            continue
        rows += [(target, "coefficient", t, float(b), float(e), int(fit.n))
                 for t, b, e in zip(fit.terms, fit.estimate, fit.std_error)]
        rows.append((target, "fit", "r_squared", 1.0 - fit.sse / fit.sst if fit.sst > 0 else None, None, int(fit.n)))
    scored.unpersist()
    data.unpersist()
    return spark.createDataFrame(
        rows, "model string, part string, name string, value double, std_error double, n bigint")
