"""Sources, sinks and restartable streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowfuse.sources.schemas import LOSS_TRACE, SPEND_PANEL
from rowfuse.sources.tables import SchemaMismatch, read_csv, read_declared, read_table, scan_csv, write_csv
from rowfuse.streaming import ingest
from rowfuse.streaming.ingest import ingest_stream
from rowfuse.streaming.loss_monitor import MonitorTables, monitor_stream
from rowfuse.streaming.risk_scores import save_model, score_stream
from rowfuse.plans.training_log import trailing_mean


def test_declared_schema_mismatch_fails(spark, sf001):
    with pytest.raises(SchemaMismatch):
        read_declared(spark, os.path.join(sf001, "risk_patients.parquet"), SPEND_PANEL)


def test_csv_round_trip_keeps_nulls_and_empty_strings(spark):
    # Made-up rows with commas, quotes, an empty string and a null.
    rows = [("a,b", 'say "hi"', 1.5), ("", None, float("inf")), ("x\\ny", "Côte d'Ivoire", -0.1),
            ("\\N", "\\\\N", 0.1), ("two\nlines", " \\N", 2.0)]
    df = spark.createDataFrame(rows, "s string, t string, d double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_scan_finds_types_and_missing_values(spark):
    # Made-up fields: numbers beside missing marks, a number too large for a bigint, odd texts.
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "scan.csv")
    with open(path, "w") as f:
        f.write('whole,real,huge,text,none,code\n1,-inf,99999999999999999999,"a, ""b""\nc",NA,007\n'
                '"NA",1e3,2,n/a,,12\n-3,nan,3, NA ,"",13\n')
    df = scan_csv(spark, path, ["code"])
    assert dict(df.dtypes) == {"whole": "bigint", "real": "double", "huge": "double", "text": "string",
                               "none": "double", "code": "string"}
    assert [tuple(r) for r in df.collect()] == [
        (1, float("-inf"), 1e20, 'a, "b"\nc', None, "007"), (None, 1e3, 2.0, None, None, "12"),
        (-3, None, 3.0, " NA ", None, "13")]


def test_streamed_scores_survive_a_restart(spark):
    # Made-up rows: the label follows x, one row lacks a feature and one comes twice.
    rows = [(f"r{i}", float(i), 1.0, int(i > 10) if i != 9 else 1) for i in range(20)]
    df = spark.createDataFrame(rows + [("gap", None, 1.0, 1), rows[0]], "id string, x double, same double, y int")
    live, work = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="state-")
    model, out, ckpt = (os.path.join(work, n) for n in ("model", "scores", "checkpoint"))
    save_model(df, ["x", "same"], "y", model)
    for part in (df.where("x < 5"), df.where("x >= 5 or x is null")):
        part.write.mode("append").parquet(live)
        scores = score_stream(spark, live, df.schema, model, ["id"], out, ckpt)
    got = [tuple(r) for r in scores.collect()]
    assert len(got) == 22 and dict(got)["gap"] is None and len(set(got)) == 21
    assert dict(got)["r0"] < 0.2 and dict(got)["r19"] > 0.8


def _landing(spark, df, files):
    """Split a table into single Parquet files part0.parquet, part1.parquet, ..."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = df.withColumn("_f", F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    for f in range(files):
        out = os.path.join(folder, f"tmp{f}")
        parts.filter(F.col("_f") == f).drop("_f").coalesce(1).write.parquet(out)
        (name,) = [n for n in os.listdir(out) if n.endswith(".parquet")]
        os.rename(os.path.join(out, name), os.path.join(folder, f"part{f}.parquet"))
    return folder


def test_ingest_restart_gives_the_same_table(spark, sf001):
    panel = read_table(spark, sf001, "spend_panel")
    src = _landing(spark, panel, 3)
    live = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="state-")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    # First run sees one file, the restarted run sees all three.
    os.rename(os.path.join(src, "part0.parquet"), os.path.join(live, "part0.parquet"))
    ingest_stream(spark, live, SPEND_PANEL, table, ckpt)
    for f in ("part1.parquet", "part2.parquet"):
        os.rename(os.path.join(src, f), os.path.join(live, f))
    out = ingest_stream(spark, live, SPEND_PANEL, table, ckpt).read(spark)
    assert out.count() == out.distinct().count()
    want = panel.select([F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
                         for c, t in panel.dtypes]).distinct()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_large_batches_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    src = _landing(spark, read_table(spark, sf001, "spend_panel"), 1)
    table = os.path.join(tempfile.mkdtemp(prefix="state-"), "table")
    ingest_stream(spark, src, SPEND_PANEL, table)
    files = spark.read.parquet(table).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 200


def test_monitor_restart_matches_batch_result(spark, sf001):
    log = read_table(spark, sf001, "loss_trace")
    src = _landing(spark, log, 2)
    live = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="state-")
    tables = MonitorTables(os.path.join(work, "raw"), os.path.join(work, "res"), os.path.join(work, "ck"))
    os.rename(os.path.join(src, "part1.parquet"), os.path.join(live, "part1.parquet"))
    monitor_stream(spark, live, LOSS_TRACE, tables=tables)
    os.rename(os.path.join(src, "part0.parquet"), os.path.join(live, "part0.parquet"))
    got = monitor_stream(spark, live, LOSS_TRACE, tables=tables).read(spark)
    want = trailing_mean(spark, sf001)
    g = sorted(map(tuple, got.collect()))
    w = sorted(map(tuple, want.collect()))
    assert [r[:3] for r in g] == [r[:3] for r in w]
    assert [r[3] for r in g] == pytest.approx([r[3] for r in w], rel=1e-12)
