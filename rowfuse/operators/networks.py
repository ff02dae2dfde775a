"""Small dense networks trained data-parallel on Spark.

The networks here are a few dense layers (an autoencoder, a binary
classifier), so each task can run its forward and backward passes with
NumPy on Arrow batches. Training follows federated averaging
(McMahan et al., 2017): the rows are split into hash shards, kept
partitioned by shard; every round broadcasts the current weights, each
shard takes ``local_steps`` Adam steps on mini-batches it samples from its
own rows, and the weights are averaged by shard size on the executors. One
weight vector per round reaches the driver; the losses stay in a table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import qcol, scratch_path, seeded_hash, ship_package
from .nearest import matrix

# Every training averages at least this many shards, whatever the table's size.
MIN_SHARDS = 8


@dataclass
class DenseNet:
    """Dense layers with per-layer activation ('relu', 'linear' or 'sigmoid')."""

    sizes: list[int]
    acts: list[str]
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)
    dropout: list[float] = field(default_factory=list)

    def copy(self) -> "DenseNet":
        return DenseNet(list(self.sizes), list(self.acts), [w.copy() for w in self.weights],
                        [b.copy() for b in self.biases], list(self.dropout))

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for pair in zip(self.weights, self.biases) for a in pair])

    def load_flat(self, vec: np.ndarray) -> None:
        pos = 0
        for i in range(len(self.weights)):
            w, b = self.weights[i], self.biases[i]
            self.weights[i] = vec[pos : pos + w.size].reshape(w.shape)
            pos += w.size
            self.biases[i] = vec[pos : pos + b.size].reshape(b.shape)
            pos += b.size

    def single_precision(self) -> "DenseNet":
        return DenseNet(list(self.sizes), list(self.acts), [w.astype(np.float32) for w in self.weights],
                        [b.astype(np.float32) for b in self.biases], list(self.dropout))


def init_net(sizes: list[int], acts: list[str], seed: int = 42,
             dropout: list[float] | None = None) -> DenseNet:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    ws, bs = [], []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        ws.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        bs.append(rng.uniform(-bound, bound, size=fan_out))
    return DenseNet(list(sizes), list(acts), ws, bs, list(dropout or [0.0] * len(ws)))


def _act(z: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60)))
    return z


def forward(net: DenseNet, x: np.ndarray, rng: np.random.Generator | None = None,
            upto: int | None = None):
    """Forward pass; with ``rng`` inverted dropout is applied after hidden layers."""
    cache = [x]
    h = x
    layers = len(net.weights) if upto is None else upto
    for i in range(layers):
        z = h @ net.weights[i] + net.biases[i]
        h = _act(z, net.acts[i])
        mask = None
        p = net.dropout[i] if i < len(net.dropout) else 0.0
        if rng is not None and p > 0.0:
            mask = (rng.random(h.shape, dtype=np.float32) >= p) / h.dtype.type(1.0 - p)
            h = h * mask
        cache.append((z, h, mask))
    return h, cache


def _backward(net: DenseNet, cache, grad_out: np.ndarray):
    grads_w, grads_b = [None] * len(net.weights), [None] * len(net.weights)
    g = grad_out
    for i in reversed(range(len(net.weights))):
        z, h, mask = cache[i + 1]
        if mask is not None:
            g = g * mask
        if net.acts[i] == "relu":
            g = g * (z > 0)
        elif net.acts[i] == "sigmoid":
            s = _act(z, "sigmoid")
            g = g * s * (1.0 - s)
        prev = cache[i] if i == 0 else cache[i][1]
        grads_w[i] = prev.T @ g
        grads_b[i] = g.sum(axis=0)
        g = g @ net.weights[i].T
    return grads_w, grads_b


def loss_and_grad(net: DenseNet, x: np.ndarray, y: np.ndarray, loss: str, scale: float,
                  rng: np.random.Generator | None):
    """Mean loss and gradients. 'mse' is mean squared error / ``scale``;
    'bce' is binary cross-entropy on a sigmoid output (computed from logits)."""
    out, cache = forward(net, x, rng)
    n = x.shape[0]
    if loss == "bce":
        z = cache[-1][0]
        value = float(np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))))
        gz = (_act(z, "sigmoid") - y) / n
        # the gradient is taken at the logit, so skip the sigmoid derivative
        acts = net.acts[-1]
        net.acts[-1] = "linear"
        gw, gb = _backward(net, cache, gz)
        net.acts[-1] = acts
        return value, gw, gb
    diff = out - y
    value = float(np.mean(diff * diff) / scale)
    gw, gb = _backward(net, cache, 2.0 * diff / (diff.size * scale))
    return value, gw, gb


def adam_train(net: DenseNet, x: np.ndarray, y: np.ndarray, steps: int, batch: int, lr: float,
               loss: str, scale: float, rng: np.random.Generator) -> list[float]:
    """``steps`` Adam updates on mini-batches drawn with replacement from (x, y)."""
    m = [np.zeros_like(w) for w in net.weights] + [np.zeros_like(b) for b in net.biases]
    v = [np.zeros_like(a) for a in m]
    b1, b2, eps = 0.9, 0.999, 1e-8
    losses = []
    k = len(net.weights)
    for t in range(1, steps + 1):
        idx = rng.integers(0, x.shape[0], size=min(batch, x.shape[0]))
        value, gw, gb = loss_and_grad(net, x[idx], y[idx], loss, scale, rng)
        losses.append(value)
        grads = gw + gb
        params = net.weights + net.biases
        for i, (p, g) in enumerate(zip(params, grads)):
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            mh = m[i] / (1 - b1**t)
            vh = v[i] / (1 - b2**t)
            p -= lr * mh / (np.sqrt(vh) + eps)
        net.weights, net.biases = params[:k], params[k:]
    return losses


_ROUND_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("params", T.ArrayType(T.DoubleType())),
        T.StructField("losses", T.ArrayType(T.DoubleType())),
    ]
)


def _round_fn(net_b, steps: int, batch: int, lr: float, loss: str, scale: float, seed: int,
              round_no: int, autoencode: bool):
    def run(rows: pa.Table) -> pa.Table:
        # Straight to one matrix: a row as an object of its own takes several times the room.
        shard, order = rows.column("_shard")[0].as_py(), np.argsort(rows.column("_rid").to_numpy(), kind="stable")
        x = matrix(rows, "_x", np.float32)[order]
        y = x if autoencode else rows.column("_y").to_numpy().astype(np.float32)[order].reshape(-1, 1)
        net = net_b.value.single_precision()
        rng = np.random.default_rng([seed, round_no, shard])
        losses = adam_train(net, x, y, steps, batch, lr, loss, scale, rng)
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": pa.array([len(x)], pa.int64()),
                         "params": pa.array([net.flat().astype(np.float64)], pa.list_(pa.float64())),
                         "losses": pa.array([losses], pa.list_(pa.float64()))})

    return run


@dataclass
class TrainResult:
    net: DenseNet
    losses: DataFrame  # round, shard, step, loss


def train_federated(
    df: DataFrame,
    row_id: str,
    features: list[str],
    net: DenseNet,
    target: str | None = None,
    loss: str = "mse",
    scale: float = 1.0,
    rounds: int = 20,
    local_steps: int = 100,
    batch: int = 1024,
    lr: float = 1e-3,
    shard_rows: int = 50_000,
    seed: int = 42,
) -> TrainResult:
    """Train ``net`` on ``features`` (and ``target``; none means reconstruct the input).

    Rows go to ``ceil(rows / shard_rows)`` hash shards, at least ``MIN_SHARDS``,
    repartitioned by shard and cached once, so each round is one pass of grouped
    Arrow batches with no further shuffle. What the shards return is written to
    the working folder, where the losses stay.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_rows = df.count()
    shards = max(MIN_SHARDS, -(-n_rows // shard_rows))
    data = df.select(
        F.pmod(seeded_hash(seed, "shard", qcol(row_id)), F.lit(shards)).cast("int").alias("_shard"),
        F.xxhash64(qcol(row_id)).alias("_rid"),
        F.array(*[qcol(c).cast("double") for c in features]).alias("_x"),
        *([qcol(target).cast("double").alias("_y")] if target else []),
    ).repartition(shards, "_shard").persist()
    current = net.copy()
    path = scratch_path(spark, "training")
    for r in range(rounds):
        net_b = spark.sparkContext.broadcast(current)
        data.groupBy("_shard").applyInArrow(
            _round_fn(net_b, local_steps, batch, lr, loss, scale, seed, r, target is None),
            _ROUND_SCHEMA,
        ).write.parquet(f"{path}/round={r}")
        mean = spark.read.schema(_ROUND_SCHEMA).parquet(f"{path}/round={r}").select(
            Summarizer.mean(array_to_vector("params"), F.col("n").cast("double"))).first()[0]
        if mean.size:  # an empty table leaves the weights as they are
            current.load_flat(mean.toArray())
        net_b.unpersist()
    data.unpersist()
    stored = spark.read.schema(T.StructType(_ROUND_SCHEMA.fields + [T.StructField("round", T.IntegerType())]))
    losses = stored.parquet(path).select("round", "shard", F.posexplode("losses").alias("_at", "loss")).select(
        "round", "shard", (F.col("round") * local_steps + F.col("_at")).alias("step"), "loss")
    return TrainResult(current, losses)


def _predict_kernel(net_b, features: list[str], keep: list[str], out_name: str, upto: int | None,
                    width: int):
    def run(batches):
        net = net_b.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = np.column_stack(
                [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in features]
            )
            out, _ = forward(net, x, None, upto)
            flat = out.astype(np.float64).ravel()
            offsets = np.arange(0, n * width + 1, width, dtype=np.int32)
            arr = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [arr], names=keep + [out_name]
            )

    return run


def predict(df: DataFrame, net: DenseNet, features: list[str], keep: list[str],
            out_name: str = "output", upto: int | None = None) -> DataFrame:
    """Run the network (or its first ``upto`` layers) on every row in Arrow batches.

    Returns ``keep`` columns plus ``out_name`` as ``array<double>``.
    """
    spark = df.sparkSession
    ship_package(spark)
    width = net.sizes[upto if upto is not None else len(net.sizes) - 1]
    net_b = spark.sparkContext.broadcast(net)
    names = [f"_f{i}" for i in range(len(features))]
    keep_names = [f"_k{i}" for i in range(len(keep))]
    data = df.select(*[qcol(c).alias(k) for c, k in zip(keep, keep_names)],
                     *[qcol(c).cast("double").alias(nm) for c, nm in zip(features, names)])
    fields = [T.StructField(k, data.schema[k].dataType) for k in keep_names] + [
        T.StructField(out_name, T.ArrayType(T.DoubleType()))
    ]
    out = data.mapInArrow(
        _predict_kernel(net_b, names, keep_names, out_name, upto, width), T.StructType(fields)
    )
    return out.select(*[F.col(k).alias(c) for k, c in zip(keep_names, keep)], out_name)
