"""Scorers of every kind: equal scores, equal jobs, and the best blend of a request."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators import blends, contracts
from mixspark.operators.auditing import audit_scorer
from mixspark.operators.network import forward_symmetric
from mixspark.plans import model_jobs
from mixspark.plans.common import clean, table

LINEAR = "x1 + 2 * x2 + 3 * x3 + c1_d1"


def linear(frame: pd.DataFrame) -> np.ndarray:
    return (frame["x1"] + 2 * frame["x2"] + 3 * frame["x3"] + frame["c1_d1"]).to_numpy()


@pytest.fixture(scope="module")
def scorers(spark):
    return {"column": F.expr(LINEAR), "transformer": SQLTransformer(statement=f"SELECT *, {LINEAR} AS prediction FROM __THIS__"), "function": linear}


def lattice(m: int) -> np.ndarray:
    return np.array([(i, j, m - i - j) for i in range(m + 1) for j in range(m + 1 - i)]) / m


def test_audit_of_a_network_equals_the_stored_audit(spark, small_dir):
    (stored,) = [r for r in model_jobs.audit_model(spark, small_dir).collect() if r["model_version"] == model_jobs.alias_version(spark, small_dir, "champion")]
    (net,) = model_jobs.networks(spark, small_dir, [stored["model_version"]])
    row = audit_scorer(clean(spark, small_dir), net).first()
    assert row["passed"] == stored["passed"] and row["out_of_range"] == stored["out_of_range"]
    assert [row["nudge_max"], row["direction_gain"]] == pytest.approx([stored["nudge_max"], stored["direction_gain"]], rel=1e-6)


def test_best_blends_reach_the_optimum(spark, small_dir):
    found = model_jobs.best_blends(spark, small_dir).toPandas()
    requests = contracts.validate_region_requests(table(spark, small_dir, "region_requests")).where("valid").toPandas()
    assert len(found) == 4 * len(requests) and not found.duplicated(["request_id", "scorer"]).any()
    x = found[spec.FRACTIONS].to_numpy()
    assert (x >= 0).all() and np.abs(x.sum(axis=1) - 1).max() < 1e-9
    aliases = {a: model_jobs.alias_version(spark, small_dir, a) for a in ("champion", "challenger")}
    nets = {n.version: n for n in model_jobs.networks(spark, small_dir)}
    grid = lattice(100)
    for request in requests.itertuples():
        d = np.array([v for pair in request.descriptors for v in pair], float)
        for row in found[found.request_id == request.request_id].itertuples():
            if row.scorer in aliases:
                score = lambda p: forward_symmetric(nets[aliases[row.scorer]], np.hstack([p, np.tile(d, (len(p), 1))]))
            else:
                score = lambda p: closed_form(p, d.reshape(3, 2), *spec.PROTOCOL_CONSTANTS[row.scorer])
            every, sign = score(grid), 1 if request.objective == "maximize" else -1
            assert sign * row.score >= (sign * every).max() - 0.01 * (every.max() - every.min())
            assert row.score == pytest.approx(score(np.array([[row.x1, row.x2, row.x3]]))[0], rel=1e-6)


def closed_form(x: np.ndarray, d: np.ndarray, antagonism: float, offset: float) -> np.ndarray:
    pure = 5 + 1.8 * d[:, 0] - 0.9 * d[:, 1] + 0.4 * d[:, 0] ** 2
    y = x @ pure + offset
    for i, j in ((0, 1), (0, 2), (1, 2)):
        y = y + (2.4 * d[i, 1] * d[j, 1] - antagonism * ((d[i] - d[j]) ** 2).sum()) * x[:, i] * x[:, j]
    return y


def test_best_blend_with_several_peaks(spark):
    """Peaks near each corner, the highest one on an edge."""
    peaks = [((0.95, 0.03, 0.02), 1.0), ((0.1, 0.9, 0.0), 1.2), ((0.05, 0.05, 0.9), 1.1)]
    bump = lambda p, h: F.lit(h) * F.exp(-300 * sum((F.col(c) - v) ** 2 for c, v in zip(spec.FRACTIONS, p)))
    rows = [(i, [[0.0, 0.0]] * 3, objective) for i, objective in enumerate(["maximize", "minimize"])]
    requests = spark.createDataFrame(rows, "request_id long, descriptors array<array<double>>, objective string")
    high, low = blends.best_blends(requests, sum(bump(*p) for p in peaks)).orderBy("request_id").collect()
    assert high["score"] == pytest.approx(1.2, abs=1e-3) and [high[c] for c in spec.FRACTIONS] == pytest.approx([0.1, 0.9, 0.0], abs=5e-3)
    assert low["score"] == pytest.approx(0, abs=1e-3)
