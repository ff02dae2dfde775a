"""Shared building blocks used by every operator.

* ``work_dir`` / ``scratch_path``: the shared folder for checkpoints and
  intermediate tables, taken from the session's ``spark.checkpoint.dir``.
* ``seeded_uniform``: partition-independent pseudo-random numbers derived
  from a seed, a purpose label and row content (``rand(seed)`` depends on
  partitioning, so it cannot give repeatable draws).
* ``with_ordinal``: a dense 0-based position in a total order, computed
  without a single-task global window.
* ``join_small``: broadcast a side only after its row count is checked.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEED = 42
# Largest number of rows a side may have to be broadcast in ``join_small``.
BROADCAST_MAX_ROWS = 2_000_000

_LOCAL_DIRS: dict[int, str] = {}
_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rowfuse`` importable on the Python workers (once per SparkContext).

    Batch kernels and group functions live in this package, so the workers
    need it just as ``spark-submit --py-files`` would provide it.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="rowfuse-code-"), "rowfuse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("rowfuse", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def work_dir(spark: SparkSession) -> str:
    """Return the shared working folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system). Only a local-mode session without the setting gets a private
    temporary folder, created once per SparkContext.
    """
    sc = spark.sparkContext
    ship_package(spark)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running rowfuse jobs"
        )
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="rowfuse-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the working folder for one written table."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the working folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def qcol(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def seeded_hash(seed: int, purpose: str, *cols: Column | str) -> Column:
    """64-bit hash of (seed, purpose, cols); identical on every partitioning."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def seeded_uniform(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A double strictly inside (0, 1) drawn from ``seeded_hash``."""
    bits = seeded_hash(seed, purpose, *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def is_finite(c: Column | str) -> Column:
    """True when a numeric value is neither null, NaN nor +/-infinity.

    Written as two range comparisons (Spark orders NaN above +infinity), so
    a Parquet scan receives them as pushed filters.
    """
    c = qcol(c) if isinstance(c, str) else c
    return (c > F.lit(float("-inf"))) & (c < F.lit(float("inf")))


def all_finite(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def nan_to_null(c: Column | str) -> Column:
    c = qcol(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def with_ordinal(
    df: DataFrame,
    order_by: list[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Append a dense 0-based position of each row in the order ``order_by``.

    Ties in ``order_by`` get an arbitrary but consistent order; pass unique
    keys where the position matters. See ``with_running_totals``.
    """
    return with_running_totals(df, order_by, {}, ordinal=name, partitions=partitions)


def with_running_totals(
    df: DataFrame,
    order_by: list[Column | str],
    sums: dict[str, str],
    ordinal: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append running sums (exclusive of the row) in a global order.

    ``sums`` maps an output name to a numeric column; the output holds the
    sum of that column over all rows strictly before the row. ``ordinal``,
    if given, names a dense 0-based row position. The rows are
    range-partitioned on the order keys, sorted within each partition and
    checkpointed so the boundaries stay fixed; one small aggregate gives each
    partition's totals (one row per partition) and so its offsets, and an
    Arrow batch pass adds offset + local running values. No step moves all
    rows through one task.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    # Arrow batch functions address columns by plain names, so work on
    # positional aliases and restore the original names at the end.
    original = list(df.columns)
    alias = {c: f"_c{i}" for i, c in enumerate(original)}
    df = df.select(*[qcol(c).alias(alias[c]) for c in original])
    order_by = [alias[c] if isinstance(c, str) else c for c in order_by]
    sums = {k: alias[v] for k, v in sums.items()}
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = checkpoint(df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys))
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(qcol(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(sums.values())
    ]
    totals = {
        r["_pid"]: [r["_n"]] + [r[f"_s{i}"] or 0.0 for i in range(len(sums))]
        for r in ranged.groupBy(F.spark_partition_id().alias("_pid")).agg(*aggs).collect()
    }
    offsets: dict[int, list] = {}
    running = [0] + [0.0] * len(sums)
    for pid in sorted(totals):
        offsets[pid] = list(running)
        running = [a + b for a, b in zip(running, totals[pid])]
    sum_cols = list(sums.values())
    sum_names = list(sums.keys())

    def add_running(batches):
        # The range partition a batch came from is carried in ``_pid`` (taken
        # below the Arrow pass), not read from the task: a later coalesce runs
        # several partitions in one task.
        pos0, acc = None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if pos0 is None:
                start = offsets.get(int(batch.column("_pid")[0].as_py()),
                                    [0] + [0.0] * len(sum_cols))
                pos0, acc = start[0], np.array(start[1:], dtype=np.float64)
            extra, names = [], []
            if ordinal:
                extra.append(pa.array(np.arange(pos0, pos0 + batch.num_rows, dtype=np.int64)))
                names.append(ordinal)
            for idx, (c, nm) in enumerate(zip(sum_cols, sum_names)):
                vals = batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                vals = np.nan_to_num(vals, nan=0.0)
                csum = np.cumsum(vals)
                extra.append(pa.array(acc[idx] + csum - vals))
                names.append(nm)
                acc[idx] = acc[idx] + csum[-1]
            pos0 += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + extra, names=list(batch.schema.names) + names
            )

    extra_fields = ([T.StructField(ordinal, T.LongType(), False)] if ordinal else []) + [
        T.StructField(nm, T.DoubleType(), False) for nm in sum_names
    ]
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    out = tagged.mapInArrow(add_running, T.StructType(tagged.schema.fields + extra_fields))
    return out.select(*[F.col(alias[c]).alias(c) for c in original],
                      *[f.name for f in extra_fields])


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its counted size is under ``max_rows``.

    Beyond the bound the join is left to the planner (sort-merge with AQE
    skew splitting), so the broadcast never grows with the data unchecked.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")


def ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def log_safe(x: float) -> float:
    return math.log(x) if x > 0 else float("-inf")
