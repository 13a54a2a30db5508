"""Operators on small hand-built tables with known answers, and their laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.plans.common import table
from mixspark.operators import contracts, drift, splits
from mixspark.operators.network import Network, forward, forward_symmetric, PERMUTED_COLUMNS
from mixspark.operators.scan import running_totals

D = [[0.1, 0.2], [0.0, -0.1], [0.3, 0.4]]


def descriptor_row(protocol: str, x=(0.5, 0.3, 0.2)) -> dict:
    row = {"study_id": "S1", "protocol": protocol, "x1": x[0], "x2": x[1], "x3": x[2]}
    for i in range(3):
        for j in range(2):
            row[spec.descriptor(i + 1, j + 1)] = D[i][j]
    return row


# ------------------------------------------------------------ surface model


# --------------------------------------------------------------- designs


# ---------------------------------------------------------------- region size and ranking


@pytest.mark.parametrize("n,f,k", [(4000, 0.05, 200), (100, 0.001, 3), (5, 1.0, 5), (30, 0.15, 4)])
def test_region_size(spark, n, f, k):
    from mixspark.functions.columns import region_size

    assert spark.range(1).select(region_size(F.lit(n), F.lit(f))).first()[0] == k


def _random_candidates(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for key in range(6):
        n = int(rng.integers(5, 60))
        scores = np.round(rng.normal(size=n), 1)  # rounded so that ties occur
        x = rng.dirichlet([1, 1, 1], size=n)
        k = int(rng.integers(1, 8))
        for i in range(n):
            rows.append((key, i, *[float(v) for v in x[i]], float(scores[i]), k, bool(key % 2)))
    return spark.createDataFrame(rows, "key long, cid long, x1 double, x2 double, x3 double, score double, k int, mx boolean")


# ------------------------------------------------------------------- hull


# ------------------------------------------------------------------ splits


@pytest.mark.parametrize("n,sizes", [(30, (4, 4, 22)), (40, (6, 6, 28)), (200, (30, 30, 140))])
def test_split_sizes_are_exact_under_any_partitioning(spark, n, sizes):
    studies = spark.createDataFrame([(f"S{i:04d}",) for i in range(n)], "study_id string")
    results = []
    for parts in (1, 5):
        assigned = splits.assign_splits(studies.repartition(parts), 0.15, 0.15, seed=17).toPandas()
        counts = assigned.split.value_counts().to_dict()
        assert (counts.get("val"), counts.get("test"), counts.get("train")) == sizes
        assert assigned.study_id.is_unique and len(assigned) == n
        results.append(assigned.sort_values("study_id").reset_index(drop=True))
    pd.testing.assert_frame_equal(results[0], results[1])


def test_split_refuses_empty_train(spark):
    studies = spark.createDataFrame([(f"S{i}",) for i in range(10)], "study_id string")
    with pytest.raises(ValueError):
        splits.assign_splits(studies, 0.6, 0.6)


def test_running_totals_match_cumulative_sums(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "v": rng.normal(size=500).round(2), "w": rng.integers(1, 5, 500)})
    pdf = pdf.groupby(["g", "v"], as_index=False).w.sum()
    for buckets in (None, 1, 4, 64):
        out = running_totals(spark.createDataFrame(pdf), ["g"], ["v"], ["w"], n_buckets=buckets).toPandas()
        out = out.sort_values(["g", "v"])
        expected = pdf.sort_values(["g", "v"]).groupby("g").w.cumsum()
        assert out.run_w.tolist() == expected.tolist()


# ---------------------------------------------------------------- features


# ------------------------------------------------------------------- drift


def _sides(spark, ref, cur):
    rows = [("reference", "a", float(v)) for v in ref] + [("current", "a", float(v)) for v in cur]
    long = spark.createDataFrame(rows, "side string, column_name string, value double")
    return drift.drift_statistics(drift.side_counts(long, []), [])


def test_edges_match_numpy_quantiles(spark):
    rng = np.random.default_rng(1)
    ref = np.round(rng.normal(size=997), 2)
    edges = _sides(spark, ref, ref[:10])["edges"].first()["edges"]
    expected = np.unique(np.quantile(ref, np.arange(11) / 10))
    expected[0], expected[-1] = -np.inf, np.inf
    assert np.allclose(edges, expected, rtol=0, atol=1e-12)


def test_new_categories(spark, odd_dir):
    """Against sets built row by row, for every batch and categorical column of a table with odd rows."""
    trials = table(spark, odd_dir, "trials")
    rows = trials.select("batch_id", *spec.CATEGORICAL_COLUMNS).collect()
    for batch in (12, 30, 40):
        found = drift.new_categories(trials.where(F.col("batch_id") <= batch), list(spec.CATEGORICAL_COLUMNS), drift.side_of(batch)).collect()
        expected = {}
        for c in spec.CATEGORICAL_COLUMNS:
            side = lambda now: {r[c] for r in rows if r["batch_id"] is not None and r[c] is not None and (r["batch_id"] == batch if now else r["batch_id"] < batch)}
            if new := side(True) - side(False):
                expected[c] = sorted(new)
        assert {r["column_name"]: sorted(r["new_values"]) for r in found if r["new_values"]} == expected


# ---------------------------------------------------------------- evaluation


# ----------------------------------------------------------------- contracts


def test_field_rules_report_every_failure(spark):
    # Made-up defective rows for the test: a NaN fraction, an infinite descriptor, a null target.
    base = descriptor_row("v1") | {"trial_id": 1, "batch_id": 0, "family": "esters", "y": 1.0}
    rows = [
        base,
        base | {"trial_id": 2, "x1": float("nan")},
        base | {"trial_id": 3, "c2_d1": float("inf"), "family": "Esters"},
        base | {"trial_id": 4, "y": None, "batch_id": -1},
        base | {"trial_id": 5, "x1": 0.6},
    ]
    columns = list(base)
    schema = ", ".join(f"{c} {'string' if isinstance(base[c], str) else 'bigint' if c in ('trial_id', 'batch_id') else 'double'}" for c in columns)
    df = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema)
    out = {(r["trial_id"], r["column_name"], r["check"]) for r in contracts.validate_experiments(df).collect()}
    assert (2, "x1", "finite") in out and (2, "x1", "range") in out
    assert (3, "c2_d1", "finite") in out and (3, "family", "allowed") in out
    assert (4, "y", "not_null") in out and (4, "batch_id", "range") in out
    assert (5, "x1+x2+x3", "sum_to_one") in out
    assert not any(t == 1 for t, _, _ in out)


def test_formulation_limits_and_joint_faults(spark):
    """The sum may be off by 1e-6 and no more; a request with several faults reports each."""
    nan, inf = float("nan"), float("inf")
    third = 1 / 3
    cases = [
        ([third, third, third + 9e-7], D, set()),
        ([third, third, third - 9e-7], D, set()),
        ([third, third, third + 2e-6], D, {"composition_sum"}),
        ([third, third, third - 2e-6], D, {"composition_sum"}),
        ([0.0, 0.0, 1.0], D, set()),
        ([-1e-9, 0.0, 1.0 + 1e-9], D, {"composition_value"}),
        ([nan, None, inf], None, {"composition_value", "descriptors_null"}),
        ([-1.0], [], {"composition_size", "composition_value", "descriptors_shape"}),
        ([0.1] * 4, [None, [nan, 0.0], [1.0, 1.0]], {"composition_size", "descriptors_shape", "descriptors_value"}),
        (None, [[1.0, 2.0, 3.0]] * 3, {"composition_null", "descriptors_shape"}),
        ([0.5, 0.5, 0.5], [[1.0, None]] * 3, {"composition_sum", "descriptors_value"}),
    ]
    rows = [(i, c, d) for i, (c, d, _) in enumerate(cases)]
    df = spark.createDataFrame(rows + rows, "request_id long, composition array<double>, descriptors array<array<double>>")
    found = [(r["request_id"], r["reason"]) for r in contracts.validate_formulations(df).collect()]
    assert sorted(found) == sorted((i, reason) for i, case in enumerate(cases) for reason in case[2])


# ------------------------------------------------------------------ network


def _tiny_network(seed: int = 0) -> Network:
    rng = np.random.default_rng(seed)
    layers = ((rng.normal(size=(4, 9)), rng.normal(size=4)), (rng.normal(size=(1, 4)), rng.normal(size=1)))
    return Network("tiny", tuple(spec.FEATURES), rng.normal(size=9), rng.uniform(0.5, 2, size=9), layers)


def test_forward_matches_a_hand_computation():
    net = _tiny_network()
    x = np.random.default_rng(1).normal(size=(5, 9))
    z = (x - net.mean) / net.std
    h = z @ net.layers[0][0].T + net.layers[0][1]
    h = h / (1 + np.exp(-h))
    expected = (h @ net.layers[1][0].T + net.layers[1][1])[:, 0]
    assert np.allclose(forward(net, x), expected, rtol=0, atol=1e-12)


def test_symmetric_prediction_ignores_component_order():
    net = _tiny_network(2)
    x = np.random.default_rng(3).normal(size=(50, 9))
    base = forward_symmetric(net, x)
    for cols in PERMUTED_COLUMNS:
        assert np.max(np.abs(forward_symmetric(net, x[:, cols]) - base)) < 1e-9
