"""Fusions with a known answer, and models that do the same after saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowfuse.core import checkpoint, qcol
from rowfuse.plans.fusion import PanelRiskModel, clean_persons, fit_panel_risk, fuse, regress_matched
from rowfuse.plans.prepare import prepare_cross_section

QUICK = {"rounds": 2, "local_steps": 100, "batch": 128}


def frame(spark, values, names, key):
    schema = f"{key} long, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(values)], schema)


def test_a_shared_encoder_rejoins_rows_that_look_alike(spark):
    """Both tables describe the same things under other names, the right one with an extra column."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(150, 6)) * np.array([1, 2, 1, 3, 1, 2])
    left, right = [f"l{i}" for i in range(6)], [f"r{i}" for i in range(7)]
    shuffled = np.column_stack([x[:, [3, 0, 5, 1, 4, 2]] + 0.01 * rng.normal(size=x.shape), rng.normal(size=150)])
    fusion = fuse(frame(spark, x, left, "a"), "a", left, frame(spark, shuffled, right, "b"), "b", right,
                  resample=False, encoder_options=QUICK, shared=True)
    assert fusion.model.right_encoder.features[:6] == ["r1", "r3", "r5", "r0", "r4", "r2"]
    assert fusion.model.after > fusion.model.before
    matched = fusion.matched.collect()
    assert len(matched) == len({r.right_row_id for r in matched}) == 150
    assert sum(r.a == r.right_row_id for r in matched) > 75


def test_a_saved_fusion_fuses_as_before_and_regression_finds_what_was_planted(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    persons = clean_persons(spark, folder)
    patients = prepare_cross_section(spark, folder).dropDuplicates(["patient_id"]).withColumn(
        "risk_score", F.rand(5))
    patients = checkpoint(patients)
    model = fit_panel_risk(persons, patients, encoder_options=QUICK)
    prepared = model.preparation.transform(persons)
    matched = model.fuse(prepared)
    model.save(str(tmp_path / "model"))
    loaded = PanelRiskModel.load(spark, str(tmp_path / "model"))
    again = loaded.fuse(loaded.preparation.transform(persons))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, matched.collect()))
    assert matched.count() == persons.count() == matched.select("draw").distinct().count()

    # Made up: spending depends on nothing but the matched patient's cholesterol.
    planted = matched.join(patients.select(F.col("patient_id").alias("right_row_id"), qcol("cholesterol")), "right_row_id")
    spending = prepared.drop("log_total").join(
        planted.select("zper", (2.0 * F.col("cholesterol") + 1.0).alias("log_total")), "zper")
    found = {r.term: r for r in regress_matched(loaded, spending, matched).where("target = 'log_total'").collect()}
    assert found["r_cholesterol"].estimate == pytest.approx(2.0, abs=1e-6)
    assert found["const"].r2 == pytest.approx(1.0, abs=1e-9)
