"""Stored response networks: loading and vectorised scoring.

A network is a small dense net (input standardisation, hidden layers with
SiLU, one linear output) stored as one row per model in `models` and one row
per layer in `net_weights`. Weights are small, so they are collected once on
the driver (with a size check) and shipped to tasks inside the scoring
function. Scoring runs in Arrow batches through a pandas UDF: one matrix
product per layer per batch, the six component orders stacked into one
product when an order-averaged prediction is asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark import spec
from mixspark.functions.joins import collect_small

MAX_MODELS = 1000
MAX_PARAMETERS = 50_000_000
# Rows that go through the layers at a time, so that their outputs stay in the processor's cache.
ROWS_AT_A_TIME = 512


@dataclass(frozen=True)
class Network:
    version: str
    features: tuple[str, ...]
    mean: np.ndarray
    std: np.ndarray
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    @property
    def hidden(self) -> list[int]:
        return [int(w.shape[0]) for w, _ in self.layers[:-1]]

    def column_order(self) -> list[int]:
        """Positions in the canonical feature order of this network's inputs."""
        return [spec.FEATURES.index(f) for f in self.features]

    def single_precision(self) -> Network:
        """The same network with float32 arrays: about twice the scoring rate per core.

        Meant for searches that rank many candidates (region search), where a
        relative error near 1e-7 is far below the search's own sampling error.
        The predictions a region search reports are these; all other
        predictions and metrics use the double-precision network.
        """
        return Network(
            version=self.version,
            features=self.features,
            mean=self.mean.astype(np.float32),
            std=self.std.astype(np.float32),
            layers=tuple((w.astype(np.float32), b.astype(np.float32)) for w, b in self.layers),
        )


def silu(z: np.ndarray) -> np.ndarray:
    """z / (1 + e^-z), computed with one temporary."""
    with np.errstate(over="ignore", invalid="ignore"):
        d = np.negative(z)
        np.exp(d, out=d)
        d += 1.0
        np.divide(z, d, out=d)
    return d


def forward(net: Network, x_canonical: np.ndarray) -> np.ndarray:
    """Plain prediction of rows given in canonical feature order (rows with NaN inputs give NaN)."""
    out = np.empty(len(x_canonical), np.result_type(x_canonical, net.mean))
    order, last = net.column_order(), len(net.layers) - 1
    # The same arrays serve every block: fresh ones cost about as much as the arithmetic on them.
    held = [[np.empty((min(len(out), ROWS_AT_A_TIME), len(b)), np.result_type(out, w)) for _ in range(2)] for w, b in net.layers]
    with np.errstate(over="ignore", invalid="ignore"):
        for at in range(0, len(out), ROWS_AT_A_TIME):
            h = (x_canonical[at: at + ROWS_AT_A_TIME, order] - net.mean) / net.std
            for i, (w, b) in enumerate(net.layers):
                z, d = (a[: len(h)] for a in held[i])
                np.matmul(h, w.T, out=z)
                z += b
                if i < last:  # SiLU, as in `silu`
                    np.negative(z, out=d)
                    np.exp(d, out=d)
                    d += 1.0
                    z /= d
                h = z
            out[at: at + ROWS_AT_A_TIME] = h[:, 0]
    return out


def permutation_columns(perm: tuple[int, ...]) -> list[int]:
    """Canonical column positions after reordering components by `perm`.

    Slot s takes the fraction and both descriptors of component perm[s].
    """
    fractions = list(perm)
    descriptors = [3 + 2 * p + d for p in perm for d in (0, 1)]
    return fractions + descriptors


PERMUTED_COLUMNS = [permutation_columns(p) for p in spec.PERMUTATIONS]


def forward_symmetric(net: Network, x_canonical: np.ndarray) -> np.ndarray:
    """Mean of the plain predictions over the six component orders."""
    n = x_canonical.shape[0]
    stacked = np.concatenate([x_canonical[:, cols] for cols in PERMUTED_COLUMNS], axis=0)
    return forward(net, stacked).reshape(len(PERMUTED_COLUMNS), n).mean(axis=0)


def predict(net: Network, x_canonical: np.ndarray, symmetric: bool) -> np.ndarray:
    return forward_symmetric(net, x_canonical) if symmetric else forward(net, x_canonical)


# ----------------------------------------------------------------- loading


def load_networks(models: DataFrame, net_weights: DataFrame, versions: list[str] | None = None) -> list[Network]:
    """Collect stored networks (all, or the given versions) to the driver.

    Both tables are bounded by the number of models and layers; the sizes
    are checked before collecting. Repeated weight rows are copies and count
    once.
    """
    if versions is not None:
        models = models.where(F.col("model_version").isin(versions))
        net_weights = net_weights.where(F.col("model_version").isin(versions))
    model_rows = collect_small(models.orderBy("model_version"), MAX_MODELS, "models")
    weight_rows = collect_small(
        net_weights.dropDuplicates(["model_version", "layer"]).orderBy("model_version", "layer"),
        MAX_MODELS * 64,
        "net_weights",
    )
    layers: dict[str, list] = {}
    total = 0
    for r in weight_rows:
        w = np.asarray(r["weight"], dtype=np.float64)
        b = np.asarray(r["bias"], dtype=np.float64)
        total += w.size + b.size
        layers.setdefault(r["model_version"], []).append((w, b))
    if total > MAX_PARAMETERS:
        raise ValueError("stored networks are too large to ship to tasks")
    nets = []
    for r in model_rows:
        v = r["model_version"]
        if v not in layers:
            raise ValueError(f"model {v} has no weights")
        nets.append(
            Network(
                version=v,
                features=tuple(r["features"]),
                mean=np.asarray(r["scaler_mean"], dtype=np.float64),
                std=np.asarray(r["scaler_std"], dtype=np.float64),
                layers=tuple(layers[v]),
            )
        )
    return nets


def versions_by_alias(models: DataFrame) -> dict[str, str]:
    """alias -> model_version for models that carry an alias."""
    rows = collect_small(models.where(F.col("alias").isNotNull()).select("alias", "model_version"), MAX_MODELS, "models")
    return {r["alias"]: r["model_version"] for r in rows}


# ----------------------------------------------------------------- scoring


def _matrix(cols) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])


def score_all(nets: list[Network], symmetric: bool, features: list[str] | None = None) -> Column:
    """array<double> column: one prediction per network, in the order of `nets`."""
    features = features or spec.FEATURES
    nets = list(nets)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _score(*cols: pd.Series) -> pd.Series:
        x = _matrix(cols)
        out = np.column_stack([predict(n, x, symmetric) for n in nets])
        return pd.Series(list(out))

    return _score(*[F.col(c) for c in features])


def score_one(net: Network, symmetric: bool, features: list[str] | None = None) -> Column:
    """double column: the prediction of one network."""
    features = features or spec.FEATURES

    @F.pandas_udf(T.DoubleType())
    def _score(*cols: pd.Series) -> pd.Series:
        return pd.Series(predict(net, _matrix(cols), symmetric))

    return _score(*[F.col(c) for c in features])


def score_chosen(nets: list[Network], index_col: str, symmetric: bool, features: list[str] | None = None) -> Column:
    """double column: the prediction of the network whose position is in `index_col` (null: none)."""
    features = features or spec.FEATURES
    nets = list(nets)

    @F.pandas_udf(T.DoubleType())
    def _score(idx: pd.Series, *cols: pd.Series) -> pd.Series:
        x = _matrix(cols)
        choice = idx.to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.full(len(choice), np.nan)
        for i, net in enumerate(nets):
            mask = choice == i
            if mask.any():
                out[mask] = predict(net, x[mask], symmetric)
        return pd.Series(out)

    return _score(F.col(index_col), *[F.col(c) for c in features])


def predict_long(df: DataFrame, nets: list[Network], keys: list[str], symmetric: bool) -> DataFrame:
    """One row per (input row, network): keys, model_version, prediction.

    All networks are scored in one pass over the input, then the per-network
    array is exploded, so the rows cross the JVM/Python boundary once. The outer
    explode keeps Spark from inferring a filter that would score every row again.
    """
    versions = F.array(*[F.lit(n.version) for n in nets])
    scored = df.select(*keys, score_all(nets, symmetric).alias("_p"))
    return scored.select(*keys, F.posexplode_outer("_p").alias("_i", "prediction")).select(
        *keys, F.element_at(versions, F.col("_i") + 1).alias("model_version"), "prediction"
    )


def fail_if_not_finite(pred: Column, what: str) -> Column:
    """The prediction itself, or a job failure when it is NaN or infinite."""
    bad = F.isnan(pred) | (F.abs(pred) == F.lit(float("inf")))
    return F.when(pred.isNotNull() & bad, F.raise_error(F.lit(f"non-finite prediction in {what}"))).otherwise(pred)
