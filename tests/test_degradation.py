"""Degradation monitors, model comparison and the behavioural audit against scoring on the driver."""

from __future__ import annotations

import os

import numpy as np
import pytest

from mixspark import spec
from mixspark.operators.network import PERMUTED_COLUMNS, Network, forward_symmetric, predict
from mixspark.plans import model_jobs
from mixspark.plans.common import clean
from tests.conftest import data_root


def brute_history(spark, folder) -> dict:
    pdf = clean(spark, folder).select("batch_id", "y", *spec.FEATURES).toPandas()
    x = pdf[list(spec.FEATURES)].to_numpy(np.float64)
    out = {}
    for net in model_jobs.networks(spark, folder):
        sq = (forward_symmetric(net, x) - pdf["y"].to_numpy()) ** 2
        for b in sorted(pdf["batch_id"].unique()):
            ref, cur = sq[pdf["batch_id"].to_numpy() < b], sq[pdf["batch_id"].to_numpy() == b]
            if len(ref) == 0:
                continue
            r, c = float(np.sqrt(ref.mean())), float(np.sqrt(cur.mean()))
            out[(net.version, int(b))] = (len(ref), len(cur), r, c, c / r)
    return out


def test_degradation_history_and_monitor_match_brute_force(spark, small_dir):
    expected = brute_history(spark, small_dir)
    got = {(r["model_version"], r["batch_id"]): r for r in model_jobs.degradation_history(spark, small_dir).collect()}
    assert set(got) == set(expected)
    cols = ("n_reference", "n_current", "rmse_reference", "rmse_current", "ratio")
    for k, values in expected.items():
        for c, v in zip(cols, values):
            assert got[k][c] == pytest.approx(v, rel=1e-9)
    (one,) = model_jobs.monitor_degradation(spark, small_dir).collect()
    for c, v in zip(cols, expected[(one["model_version"], one["batch_id"])]):
        assert one[c] == pytest.approx(v, rel=1e-9)


def test_monitor_refuses_an_empty_side(spark, small_dir):
    with pytest.raises(Exception):
        model_jobs.monitor_degradation(spark, small_dir, batch=0).collect()


@pytest.mark.parametrize("which", ["default", "oldest"])
def test_compare_models_matches_brute_force(spark, small_dir, which):
    pdf = clean(spark, small_dir).select("batch_id", "y", *spec.FEATURES).toPandas()
    batch = None if which == "default" else int(pdf["batch_id"].min())
    (row,) = model_jobs.compare_models(spark, small_dir, batch=batch).collect()
    aliases = {r["alias"]: r["model_version"] for r in model_jobs.table(spark, small_dir, "models").collect() if r["alias"]}
    nets = {n.version: n for n in model_jobs.networks(spark, small_dir)}
    h = int(pdf["batch_id"].max()) if batch is None else batch
    part = pdf[pdf["batch_id"] == h]
    x, y = part[list(spec.FEATURES)].to_numpy(np.float64), part["y"].to_numpy()

    def rmse(version):
        return float(np.sqrt(np.mean((forward_symmetric(nets[version], x) - y) ** 2)))

    chal = rmse(aliases["challenger"])
    champ = rmse(aliases["champion"]) if "champion" in aliases else None
    assert row["challenger_version"] == aliases["challenger"]
    assert row["champion_version"] == aliases.get("champion")
    assert row["n"] == len(part)
    assert row["challenger_rmse"] == pytest.approx(chal, rel=1e-9)
    if champ is None:
        assert row["champion_rmse"] is None and row["promote"]
    else:
        assert row["champion_rmse"] == pytest.approx(champ, rel=1e-9)
        assert row["promote"] == (chal <= champ - spec.PROMOTION_MARGIN)


def test_compare_models_refuses_an_empty_holdout(spark, small_dir):
    with pytest.raises(ValueError):
        model_jobs.compare_models(spark, small_dir, batch=-1)


def test_audit_model_matches_brute_force(spark, small_dir):
    pdf = clean(spark, small_dir).select(*spec.FEATURES).toPandas()
    x = pdf[list(spec.FEATURES)].to_numpy(np.float64)
    got = {r["model_version"]: r for r in model_jobs.audit_model(spark, small_dir).collect()}
    nets = model_jobs.networks(spark, small_dir)
    assert set(got) == {n.version for n in nets}
    for net in nets:
        base = forward_symmetric(net, x)
        gap = max(float(np.max(np.abs(forward_symmetric(net, x[:, cols]) - base))) for cols in PERMUTED_COLUMNS)
        nudged = x.copy()
        nudged[:, 0] += 1e-6
        nudged[:, 1] -= 1e-6
        nudge = float(np.max(np.abs(forward_symmetric(net, nudged) - base)))
        out = int(np.sum(~np.isfinite(base) | (base <= -20) | (base >= 30)))
        hi, lo = x.copy(), x.copy()
        for a in (hi, lo):
            a[:, 0:3] = (1.0, 0.0, 0.0)
        hi[:, 3], lo[:, 3] = 1.0, 0.0
        gain = float(np.mean(forward_symmetric(net, hi) - forward_symmetric(net, lo)))
        row = got[net.version]
        assert row["perm_gap"] == pytest.approx(gap, abs=1e-9)
        assert row["nudge_max"] == pytest.approx(nudge, rel=1e-6, abs=1e-12)
        assert row["out_of_range"] == out
        assert row["direction_gain"] == pytest.approx(gain, rel=1e-9)
        assert row["passed"] == (row["perm_gap"] <= 1e-5 and nudge < 1e-2 and out == 0 and gain > 0.5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regression_scores_match_brute_force(spark, folder):
    root = os.path.join(data_root(), folder)
    pdf = clean(spark, root).select("batch_id", "y", *spec.FEATURES).toPandas()
    x = pdf[list(spec.FEATURES)].to_numpy(np.float64)
    got = {(r["model_version"], r["batch_id"]): r for r in model_jobs.regression_scores(spark, root).collect()}
    expected = {}
    for net in model_jobs.networks(spark, root):
        pred = forward_symmetric(net, x)
        for b in sorted(pdf["batch_id"].unique()):
            sel = pdf["batch_id"].to_numpy() == b
            y, r = pdf["y"].to_numpy()[sel], pred[sel] - pdf["y"].to_numpy()[sel]
            ss_tot = float(np.sum((y - y.mean()) ** 2))
            r2 = None if ss_tot == 0 else 1.0 - float(np.sum(r * r)) / ss_tot
            expected[(net.version, int(b))] = (int(sel.sum()), float(np.sqrt(np.mean(r * r))), float(np.mean(np.abs(r))), r2)
    assert set(got) == set(expected)
    for k, (n, rmse, mae, r2) in expected.items():
        row = got[k]
        assert row["n"] == n
        assert row["rmse"] == pytest.approx(rmse, rel=1e-9)
        assert row["mae"] == pytest.approx(mae, rel=1e-9)
        if r2 is None:
            assert row["r2"] is None
        else:
            assert row["r2"] == pytest.approx(r2, rel=1e-9, abs=1e-12)


def squared_errors(spark, folder):
    """Clean trials with a column of squared errors for each stored model."""
    pdf = clean(spark, folder).select("batch_id", "lab_site", "family", "protocol", "y", *spec.FEATURES).toPandas()
    for net in model_jobs.networks(spark, folder):
        pdf[net.version] = (forward_symmetric(net, pdf[list(spec.FEATURES)].to_numpy(np.float64)) - pdf["y"]) ** 2
    return pdf


def test_score_shift_by_site_matches_brute_force(spark, small_dir):
    pdf, champion = squared_errors(spark, small_dir), model_jobs.alias_version(spark, small_dir, "champion")
    got = {(r["lab_site"], r["batch_id"]): r for r in model_jobs.score_shift_by_site(spark, small_dir).collect()}
    groups = dict(list(pdf.groupby(["lab_site", "batch_id"])))
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        rmse, whole = rows[champion].mean() ** 0.5, pdf.loc[pdf["batch_id"] == key[1], champion].mean() ** 0.5
        assert got[key]["n"] == len(rows) and got[key]["protocols"] == sorted(set(rows["protocol"]))
        assert [got[key][c] for c in ("rmse", "batch_rmse", "ratio")] == pytest.approx([rmse, whole, rmse / whole], rel=1e-9)


def test_revalidation_reasons_match_brute_force(spark, small_dir):
    pdf = squared_errors(spark, small_dir)
    got = {(r["model_version"], r["batch_id"]): r for r in model_jobs.revalidation_reasons(spark, small_dir).collect()}
    expected = set()
    for model in model_jobs.table(spark, small_dir, "models").collect():
        version, through = model["model_version"], model["trained_through_batch"]
        known = pdf[pdf["batch_id"] <= through]
        for batch, rows in pdf[pdf["batch_id"] > through].groupby("batch_id"):
            expected.add((version, batch))
            row = got[version, batch]
            families, protocols = (sorted(set(rows[c]) - set(known[c])) for c in ("family", "protocol"))
            rmse, worst = rows[version].mean() ** 0.5, rows.groupby("family")[version].mean().max() ** 0.5
            assert (row["new_families"], row["new_protocols"]) == (families, protocols)
            assert (row["rmse"], row["worst_family_rmse"]) == pytest.approx((rmse, worst), rel=1e-9)
            assert row["reasons"] == [r for r, holds in (("family", families), ("gap", worst - rmse > 0.1), ("protocol", protocols)) if holds]
    assert got.keys() == expected and any(r["reasons"] for r in got.values())


def test_an_audit_scores_each_component_order_once(monkeypatch):
    rng, scored = np.random.default_rng(3), []
    net = Network("n", tuple(spec.FEATURES), np.zeros(9), np.ones(9), ((rng.normal(size=(4, 9)), rng.normal(size=4)), (rng.normal(size=(1, 4)), np.zeros(1))))

    def counted(net, x, symmetric):
        scored.append(len(x) * (6 if symmetric else 1))
        return predict(net, x, symmetric)

    monkeypatch.setattr(model_jobs, "predict", counted)
    x = rng.random((5, 9))
    found = model_jobs.audit_values(net, x, 0.1)
    assert sum(scored) == 5 * 24  # six orders of: the trial, the nudged trial, both ends of a descriptor
    assert np.allclose(found["prediction"], predict(net, x, True)) and found["perm_gap"].max() < 1e-12
    monkeypatch.setattr(model_jobs, "predict", lambda net, x, symmetric: x[:, 0] * np.arange(1, len(x) + 1))
    assert np.isfinite(model_jobs.audit_values(net, x, 0.1)["perm_gap"]).all()
