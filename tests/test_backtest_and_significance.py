"""Model backtests and drift significance against brute force on the driver."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators import backtest, resampling
from mixspark.operators.network import forward_symmetric
from mixspark.plans import model_jobs
from mixspark.plans.common import clean, table


def expected_picks(trials, prediction) -> dict:
    """study -> n_trials, n_picked, best_y, picked_best_y."""
    out = {}
    for study, rows in trials.assign(p=prediction).groupby("study_id"):
        k = min(len(rows), max(3, round(len(rows) * 0.05)))
        picked = rows.sort_values(["p", "trial_id"], ascending=[False, True]).head(k)
        out[study] = (len(rows), k, rows["y"].max(), picked["y"].max())
    return out


def test_pick_backtest_matches_the_driver(spark, small_dir):
    trials = clean(spark, small_dir).toPandas()
    got = model_jobs.pick_backtest(spark, small_dir).collect()
    nets = {n.version: n for n in model_jobs.networks(spark, small_dir)}
    trained = {r["model_version"]: r["trained_through_batch"] for r in table(spark, small_dir, "models").collect()}
    first = trials.groupby("study_id")["batch_id"].min()
    x = trials[spec.FEATURES].to_numpy()
    want = {(v, s): e for v, net in nets.items() for s, e in expected_picks(trials, forward_symmetric(net, x)).items()}
    assert len(got) == len(want)
    for r in got:
        assert (r["n_trials"], r["n_picked"], r["best_y"], r["picked_best_y"]) == want[r["model_version"], r["study_id"]]
        assert r["found"] == (r["best_y"] == r["picked_best_y"]) and r["unseen"] == (first[r["study_id"]] > trained[r["model_version"]])


def test_large_studies_are_ranked_in_parts_with_ties(spark):
    rng = np.random.default_rng(5)
    rows = [("m", "big", i, 3, float(rng.normal()), float(rng.integers(0, 9))) for i in range(900)]
    rows += [("m", "small", 1000 + i, 7, float(i), 1.0) for i in range(3)]
    scored = spark.createDataFrame(rows, "model_version string, study_id string, trial_id long, batch_id long, y double, prediction double")
    models = spark.createDataFrame([("m", 3)], "model_version string, trained_through_batch long")
    got = {r["study_id"]: r for r in backtest.pick_backtest(scored, models, rows_per_bucket=100).collect()}
    frame = scored.toPandas()
    for study, want in expected_picks(frame, frame["prediction"]).items():
        assert tuple(got[study][c] for c in ("n_trials", "n_picked", "best_y", "picked_best_y")) == want
    assert got["small"]["found"] and got["small"]["unseen"] and not got["big"]["unseen"]


# ------------------------------------------------------------- significance


def psi(current, reference, edges) -> float:
    total = 0.0
    for lo, hi in zip(edges, edges[1:]):
        c, r = (max(((v >= lo) & (v < hi)).mean(), 1e-6) for v in (current, reference))
        total += (c - r) * math.log(c / r)
    return total


@pytest.fixture(scope="module")
def few_studies(spark):
    """Eleven studies in three batches; the newest two differ in their first descriptor. The second is constant."""
    rng = np.random.default_rng(3)
    rows = []
    for study in range(11):
        batch = 0 if study < 5 else 1 if study < 9 else 2
        value = [round(float(v), 2) for v in rng.normal(1.5 * (batch == 2), 1, 2)]
        rows += [(f"s{study}", batch, value[0], 1.0, value[1]) for _ in range(3 + study % 4)]
    return spark.createDataFrame(rows, "study_id string, batch_id long, c1_d1 double, c1_d2 double, c2_d1 double")


def test_draws_take_all_units_evenly():
    sizes = resampling.draw_sizes([3, 0, 7], 4, 20_000, 1)
    assert (sizes.sum(axis=1) == 4).all() and (sizes <= [3, 0, 7]).all()
    assert sizes.mean(axis=0) == pytest.approx([1.2, 0, 2.8], abs=0.03)


def test_significance_computes_the_trials_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def value(i):
        computed.add(1)
        return float(i % 7)

    rows = spark.range(60).select(F.concat(F.lit("S"), F.col("id") % 12).alias("study_id"), (F.col("id") % 12 % 3).alias("batch_id"), value("id").alias("c1_d1"))
    found = resampling.drift_significance(rows, draws=20, columns=["c1_d1"]).collect()  # the newest batch: 2
    assert [(r["column_name"], r["n_studies"]) for r in found] == [("c1_d1", 4)]
    assert computed.value <= 2 * 60  # a checkpoint computes its rows to count them, then to write them
