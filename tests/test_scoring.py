"""Bulk scoring against validation and scoring written out on the driver."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from mixspark import spec
from mixspark.operators import network
from mixspark.operators.network import Network, forward_symmetric
from mixspark.plans import model_jobs
from mixspark.plans.common import table
from tests.conftest import data_root


def finite(v) -> bool:
    return v is not None and isinstance(v, (int, float)) and math.isfinite(v)


def valid_request(comp, desc) -> bool:
    if comp is None or len(comp) != 3 or not all(finite(v) and v >= 0 for v in comp):
        return False
    if abs(comp[0] + comp[1] + comp[2] - 1.0) > 1e-6:
        return False
    if desc is None or len(desc) != 3:
        return False
    return all(pair is not None and len(pair) == 2 and all(finite(v) for v in pair) for pair in desc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_formulations_matches_driver_scoring(spark, folder):
    root = os.path.join(data_root(), folder)
    nets = {n.version: n for n in model_jobs.networks(spark, root)}
    aliases = {r["alias"]: r["model_version"] for r in table(spark, root, "models").collect() if r["alias"] is not None}
    requests = {}
    for r in table(spark, root, "formulation_requests").collect():
        requests.setdefault(r["request_id"], r)
    got = {r["request_id"]: r for r in model_jobs.score_formulations(spark, root).collect()}
    assert set(got) == set(requests)
    for rid, r in requests.items():
        version = aliases.get(r["model_alias"] if r["model_alias"] is not None else "champion")
        ok = valid_request(r["composition"], r["descriptors"]) and version in nets
        row = got[rid]
        if not ok:
            assert (row["status"], row["model_version"], row["prediction"]) == ("rejected", None, None)
            continue
        x = np.asarray([[*r["composition"], *[v for pair in r["descriptors"] for v in pair]]], dtype=np.float64)
        assert row["status"] == "ok" and row["model_version"] == version
        assert row["prediction"] == pytest.approx(float(forward_symmetric(nets[version], x)[0]), rel=1e-12, abs=1e-12)


def test_long_batches_are_scored_like_single_rows():
    rng = np.random.default_rng(3)
    layers = tuple((rng.standard_normal((out, inp)) / 8, rng.standard_normal(out)) for out, inp in ((16, 9), (8, 16), (1, 8)))
    net = Network("made-up", tuple(spec.FEATURES), np.zeros(9), np.ones(9), layers)
    rows = rng.random((2 * network.ROWS_AT_A_TIME + 3, 9))
    alone = np.concatenate([network.forward(net, row[None]) for row in rows])
    assert np.allclose(network.forward(net, rows), alone, rtol=1e-12, atol=1e-12)
    assert network.forward(net, rows[:0]).shape == (0,)
