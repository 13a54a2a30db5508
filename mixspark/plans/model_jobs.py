"""Jobs with stored networks: scoring, evaluation, monitoring, audits and region search.

Networks are small and collected once; each job scores its rows in one
pass of a pandas UDF (Arrow batches), then aggregates JVM-side.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark import spec
from mixspark.functions.columns import region_size
from mixspark.operators import backtest, blends, contracts, design, evaluation, monitoring, regions, surface
from mixspark.operators.network import (
    PERMUTED_COLUMNS,
    Network,
    _matrix,
    fail_if_not_finite,
    load_networks,
    predict,
    predict_long,
    score_chosen,
    score_one,
    versions_by_alias,
)
from mixspark.operators.scorers import Scorer, with_score
from mixspark.operators.splits import newest_batch
from mixspark.plans.common import clean, table
from mixspark.session import scratch_path

SCORED_KEYS = ["trial_id", "batch_id", "family", "y"]


def networks(spark: SparkSession, tables_dir: str, versions: list[str] | None = None) -> list[Network]:
    return load_networks(table(spark, tables_dir, "models"), table(spark, tables_dir, "net_weights"), versions)


def alias_version(spark: SparkSession, tables_dir: str, alias: str) -> str | None:
    return versions_by_alias(table(spark, tables_dir, "models")).get(alias)


def _require(version: str | None, what: str) -> str:
    if version is None:
        raise ValueError(f"no model with alias {what}")
    return version


# ------------------------------------------------------------------ scoring


def predict_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean trial scored by every stored network in its own component order."""
    return predict_long(clean(spark, tables_dir), networks(spark, tables_dir), ["trial_id"], symmetric=False)


def predict_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean trial scored by every stored network, averaged over the six component orders."""
    return predict_long(clean(spark, tables_dir), networks(spark, tables_dir), ["trial_id"], symmetric=True)


def scored_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-averaged predictions of every network with the columns evaluation needs."""
    return predict_long(clean(spark, tables_dir), networks(spark, tables_dir), SCORED_KEYS, symmetric=True)


def regression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.regression_scores(scored_trials(spark, tables_dir), ["model_version", "batch_id"])


def scores_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.scores_by_group(scored_trials(spark, tables_dir), ["model_version"])


def metrics_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long scope.metric table of every model, written as JSON lines and read back."""
    long = evaluation.metrics_table(scores_by_group(spark, tables_dir), ["model_version"])
    path = f"{out_dir or scratch_path(spark, 'metrics')}/metrics.json"
    long.write.mode("overwrite").json(path)
    return spark.read.schema("model_version string, metric string, value double").json(path)


def formulation_features(requests: DataFrame) -> DataFrame:
    """Distinct requests with their rejection reasons and nine flat feature columns."""
    distinct_requests = requests.dropDuplicates(["request_id"])
    comp = F.col("composition")
    return distinct_requests.select(
        "request_id", "received_at", "model_alias",
        contracts.formulation_reasons(comp, F.col("descriptors")).alias("reasons"),
        *[F.get(comp, i).alias(c) for i, c in enumerate(spec.FRACTIONS)],
        *design.flatten_descriptors(F.col("descriptors")),
    )


def parse_formulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = formulation_features(table(spark, tables_dir, "formulation_requests"))
    return parsed.where(F.size("reasons") == 0).select("request_id", *spec.FEATURES)


def validate_formulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.validate_formulations(table(spark, tables_dir, "formulation_requests"))


def score_requests(requests: DataFrame, nets: list[Network], aliases: dict[str, str]) -> DataFrame:
    """Score formulation requests with the model their alias names (null alias: champion).

    Invalid requests and unknown aliases are rejected with a null
    prediction; a non-finite prediction fails the job.
    """
    parsed = formulation_features(requests)
    alias = F.coalesce(F.col("model_alias"), F.lit("champion"))
    version_of = F.create_map(*[x for a, v in aliases.items() for x in (F.lit(a), F.lit(v))]) if aliases else None
    version = version_of[alias] if version_of is not None else F.lit(None).cast("string")
    positions = F.array(*[F.lit(n.version) for n in nets])
    with_model = parsed.withColumn("_version", version).withColumn(
        "_idx", (F.array_position(positions, F.col("_version")) - 1).cast("int")
    )
    ok = (F.size("reasons") == 0) & F.col("_version").isNotNull() & (F.col("_idx") >= 0)
    scored = with_model.withColumn("_pred", score_chosen(nets, "_idx", symmetric=True))
    prediction = fail_if_not_finite(F.when(ok, F.col("_pred")), "score_formulations")
    return scored.select(
        "request_id",
        "received_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.col("_version")).alias("model_version"),
        prediction.alias("prediction"),
    )


def score_formulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    aliases = versions_by_alias(table(spark, tables_dir, "models"))
    nets = networks(spark, tables_dir, sorted(set(aliases.values())))
    scored = score_requests(table(spark, tables_dir, "formulation_requests"), nets, aliases)
    return scored.select("request_id", "status", "model_version", "prediction")


# --------------------------------------------------------------- monitoring


def _score_with(df: DataFrame, scorer: Scorer, keys: list[str]) -> DataFrame:
    return with_score(df, scorer).select(*keys, "prediction")


def monitor_degradation(
    spark: SparkSession, tables_dir: str, model_version: str | None = None, batch: int | None = None, scorer: Scorer | None = None
) -> DataFrame:
    """A frozen model's RMSE on batch b, on all earlier batches, and their ratio.

    With `scorer`, that rule is judged instead of a stored model, under the name `model_version`.
    """
    version = model_version
    if scorer is None:
        version = version or _require(alias_version(spark, tables_dir, "champion"), "champion")
        (scorer,) = networks(spark, tables_dir, [version])
    trials = clean(spark, tables_dir)
    b = newest_batch(trials) if batch is None else batch
    sided = trials.where(F.col("batch_id") <= F.lit(b)).withColumn(
        "side", F.when(F.col("batch_id") == F.lit(b), F.lit("current")).otherwise(F.lit("reference"))
    )
    scored = _score_with(sided, scorer, ["side", "y"])
    # One aggregate row, computed once: checked for empty sides and returned as it is.
    row = evaluation.degradation(scored.withColumn("_k", F.lit(1)), ["_k"]).first()
    if row is None or not row["n_reference"] or not row["n_current"]:
        raise ValueError(f"batch {b}: a side is empty")
    return spark.createDataFrame(
        [(version, int(b), row["n_reference"], row["n_current"], row["rmse_reference"], row["rmse_current"], row["ratio"])],
        "model_version string, batch_id bigint, n_reference bigint, n_current bigint, "
        "rmse_reference double, rmse_current double, ratio double",
    )


def degradation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """monitor_degradation for every stored model and every batch with history, in one job.

    One scoring pass per (trial, model); squared errors are summed per
    (model, batch), and each batch's reference is the running sum of the
    batches before it (a window over the small per-batch table).
    """
    scored = scored_trials(spark, tables_dir)
    sq = (F.col("prediction") - F.col("y")) * (F.col("prediction") - F.col("y"))
    per_batch = scored.groupBy("model_version", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("sse")
    )
    before = Window.partitionBy("model_version").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    hist = per_batch.select(
        "model_version", "batch_id", "n", "sse",
        F.sum("n").over(before).alias("n_ref"), F.sum("sse").over(before).alias("sse_ref"),
    ).where(F.col("n_ref") > 0)
    return hist.select(
        "model_version", "batch_id",
        F.col("n_ref").alias("n_reference"), F.col("n").alias("n_current"),
        F.sqrt(F.col("sse_ref") / F.col("n_ref")).alias("rmse_reference"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse_current"),
    ).withColumn("ratio", F.try_divide(F.col("rmse_current"), F.col("rmse_reference")))


def score_shift_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion's RMSE per lab site and batch, to tell a site's fault from a change that meets all sites."""
    (net,) = networks(spark, tables_dir, [_require(alias_version(spark, tables_dir, "champion"), "champion")])
    return evaluation.score_shift_by_site(_score_with(clean(spark, tables_dir), net, ["lab_site", "batch_id", "protocol", "y"]))


def revalidation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored model and later batch: new families, new protocols, or one family predicted much worse."""
    scored = predict_long(
        clean(spark, tables_dir), networks(spark, tables_dir), ["batch_id", "family", "protocol", "y"], symmetric=True
    )
    return evaluation.revalidation_reasons(scored, table(spark, tables_dir, "models"))


def batch_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch's drift and champion degradation against all lower batches, in one job."""
    champion = _require(alias_version(spark, tables_dir, "champion"), "champion")
    (net,) = networks(spark, tables_dir, [champion])
    return monitoring.batch_monitor(clean(spark, tables_dir), net)


def compare_models(
    spark: SparkSession, tables_dir: str, batch: int | None = None, margin: float = spec.PROMOTION_MARGIN,
    scorers: dict[str, Scorer] | None = None,
) -> DataFrame:
    """Score one holdout batch with champion and challenger and decide on promotion.

    `scorers` can name other rules than the stored models with these aliases.
    """
    if scorers is None:
        aliases = versions_by_alias(table(spark, tables_dir, "models"))
        named = {alias: aliases[alias] for alias in ("champion", "challenger") if alias in aliases}
        nets = {n.version: n for n in networks(spark, tables_dir, list(named.values()))}
        scorers = {alias: nets[version] for alias, version in named.items()}
    else:
        named = {alias: alias for alias in scorers}
    challenger, champion = _require(named.get("challenger"), "challenger"), named.get("champion")
    trials = clean(spark, tables_dir)
    h = newest_batch(trials) if batch is None else batch
    scored = with_score(trials.where(F.col("batch_id") == F.lit(h)), scorers["challenger"], "p_chal")
    scored = with_score(scored, scorers["champion"], "p_champ") if champion else scored.withColumn("p_champ", F.lit(None).cast("double"))
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("y")) * (F.col(c) - F.col("y"))))
    aggs = [F.count(F.lit(1)).alias("n"), rmse("p_chal").alias("challenger_rmse"), rmse("p_champ").alias("champion_rmse")]
    # One aggregate row, computed once: checked for an empty holdout and returned as it is.
    row = scored.agg(*aggs).first()
    if row["n"] == 0:
        raise ValueError(f"holdout batch {h} is empty")
    out = spark.createDataFrame(
        [(champion, challenger, row["n"], row["champion_rmse"], row["challenger_rmse"])],
        "champion_version string, challenger_version string, n bigint, champion_rmse double, challenger_rmse double",
    )
    promote = F.col("champion_rmse").isNull() | (F.col("challenger_rmse") <= F.col("champion_rmse") - F.lit(margin))
    return out.withColumn("promote", promote)


# -------------------------------------------------------------------- audit

AUDIT_STRUCT = T.StructType(
    [
        T.StructField("perm_gap", T.DoubleType()),
        T.StructField("nudge", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)


def audit_values(net: Network, x: np.ndarray, nudge: float) -> pd.DataFrame:
    """Permutation gap, nudge effect, prediction and descriptor gain of each row of inputs."""
    # The orders of a reordered trial are those of the trial itself, so each is scored once.
    plain = np.stack([predict(net, x[:, order], False) for order in PERMUTED_COLUMNS])
    base = plain.mean(axis=0)
    gap = np.zeros(len(x))
    for order in PERMUTED_COLUMNS:
        again = [PERMUTED_COLUMNS.index([order[c] for c in other]) for other in PERMUTED_COLUMNS]
        gap = np.maximum(gap, np.abs(plain[again].mean(axis=0) - base))
    nudged = x.copy()
    nudged[:, 0] += nudge
    nudged[:, 1] -= nudge
    moved = np.abs(predict(net, nudged, True) - base)
    corner = x.copy()
    corner[:, 0:3] = (1.0, 0.0, 0.0)
    hi, lo = corner.copy(), corner.copy()
    hi[:, 3] = 1.0
    lo[:, 3] = 0.0
    gain = predict(net, hi, True) - predict(net, lo, True)
    return pd.DataFrame({"perm_gap": gap, "nudge": moved, "prediction": base, "gain": gain})


def audit_columns(net: Network, nudge: float = 1e-6):
    """Per-trial audit values of one network as a struct column."""

    @F.pandas_udf(AUDIT_STRUCT)
    def _audit(*cols: pd.Series) -> pd.DataFrame:
        return audit_values(net, _matrix(cols), nudge)

    return _audit(*[F.col(c) for c in spec.FEATURES])


def audit_model(
    spark: SparkSession, tables_dir: str, max_gap: float = 1e-5, max_nudge: float = 1e-2,
    low: float = -20.0, high: float = 30.0, min_gain: float = 0.5,
) -> DataFrame:
    """Behavioural audit of every stored network over the clean trials, in one scoring pass."""
    nets = networks(spark, tables_dir)
    trials = clean(spark, tables_dir)
    audited = trials.select(*[audit_columns(n).alias(f"a{i}") for i, n in enumerate(nets)])
    aggs = []
    for i in range(len(nets)):
        a = F.col(f"a{i}")
        bad = ~(F.abs(a.prediction) < F.lit(float("inf"))) | ~((a.prediction > low) & (a.prediction < high))
        aggs += [
            F.max(a.perm_gap).alias(f"g{i}"), F.max(a.nudge).alias(f"n{i}"),
            F.sum(F.coalesce(bad, F.lit(True)).cast("long")).alias(f"o{i}"), F.avg(a.gain).alias(f"d{i}"),
        ]
    wide = audited.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n.version).alias("model_version"), F.col(f"g{i}").alias("perm_gap"), F.col(f"n{i}").alias("nudge_max"),
                F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("out_of_range"), F.col(f"d{i}").alias("direction_gain"),
            )
            for i, n in enumerate(nets)
        ]
    )
    long = wide.select(F.inline(rows))
    passed = (
        (F.col("perm_gap") <= max_gap) & (F.col("nudge_max") < max_nudge)
        & (F.col("out_of_range") == 0) & (F.col("direction_gain") > min_gain)
    )
    return long.withColumn("passed", F.coalesce(passed, F.lit(False)))


# ------------------------------------------------------------ run metrics


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.best_epoch(table(spark, tables_dir, "epoch_log"))


def worst_group_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.worst_group_gap(table(spark, tables_dir, "run_metrics"))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.quality_gate(table(spark, tables_dir, "run_metrics"))


def eligible_challengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    gate = evaluation.quality_gate(table(spark, tables_dir, "run_metrics"))
    return evaluation.eligible_challengers(table(spark, tables_dir, "models"), gate)


def metrics_diff(spark: SparkSession, tables_dir: str, base: str | None = None, new: str | None = None) -> DataFrame:
    """Two runs' metrics side by side (default: the two most recent versions by name)."""
    run_metrics = table(spark, tables_dir, "run_metrics")
    if base is None or new is None:
        latest = [r[0] for r in run_metrics.select("model_version").distinct().orderBy(F.desc("model_version")).limit(2).collect()]
        if len(latest) < 2:
            raise ValueError("need two runs to compare")
        new, base = new or latest[0], base or latest[1]
    return evaluation.metrics_diff(run_metrics, base, new)


# ------------------------------------------------------------- region search


def suggest(requests: DataFrame, scorer: Scorer, key: str = "request_id") -> DataFrame:
    """Sample, score and keep the best candidates of each request.

    `requests` carries key, descriptors, n_samples, top_fraction, objective
    and seed (already validated). Candidates are generated inside the
    partition of their request (hash-partitioned by key, sized to the total
    number of candidates). A stored network scores them in single precision and
    keeps each key's best k in the same Python pass; with any other scorer a
    window in that partition keeps them. Returns the kept rows.
    """
    flat = requests.select(
        key, "n_samples", "seed", *design.flatten_descriptors(F.col("descriptors")),
        region_size(F.col("n_samples"), F.col("top_fraction")).alias("_k"),
        (F.col("objective") == F.lit("maximize")).alias("_max"),
    )
    partitions = design.fan_out_partitions(flat, "n_samples")
    candidates = design.sample_simplex(flat, partitions=partitions, key=key)
    if not isinstance(scorer, Network):
        kept = regions.keep_top(with_score(candidates, scorer, "score"), key, "sample_id", "_k", "_max")
        return kept.select(key, "sample_id", *spec.FRACTIONS, "score", "rank")
    features = list(spec.FEATURES)
    fast = scorer.single_precision()

    def fast_scores(pdf: pd.DataFrame) -> np.ndarray:
        return predict(fast, pdf[features].to_numpy(np.float32), True)

    return regions.keep_top_scored(candidates, key, "sample_id", "_k", "_max", fast_scores, scorer.version)


def describe_regions(kept: DataFrame, key: str) -> DataFrame:
    return regions.region_description(kept, key).select(
        key, "region_size",
        F.col("best_score").alias("best_prediction"), "threshold",
        "centroid_x1", "centroid_x2", "centroid_x3",
        F.col("score_min").alias("pred_min"), F.col("score_mean").alias("pred_mean"), F.col("score_max").alias("pred_max"),
        "x1_min", "x1_max", "x2_min", "x2_max", "x3_min", "x3_max",
    )


def suggest_regions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, scorer: Scorer | None = None) -> DataFrame:
    """Flagship: a promising region of the simplex for every valid region request.

    Kept candidates are checkpointed once; the summary, the envelope polygons
    and the rejected requests (with reasons) are all derived from it, and
    the last two are written under `out_dir`. The champion scores, unless
    `scorer` gives another rule.
    """
    out_dir = out_dir or scratch_path(spark, "regions")
    if scorer is None:
        (scorer,) = networks(spark, tables_dir, [_require(alias_version(spark, tables_dir, "champion"), "champion")])
    checked = contracts.validate_region_requests(table(spark, tables_dir, "region_requests"))
    checked.where(~F.col("valid")).select("request_id", "study_id", "reasons").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    valid = checked.where(F.col("valid"))
    kept = suggest(valid, scorer).checkpoint(eager=True)
    regions.region_envelope(kept, "request_id", "sample_id").write.mode("overwrite").parquet(f"{out_dir}/envelopes")
    described = describe_regions(kept, "request_id")
    info = valid.select("request_id", "study_id", "objective", "n_samples")
    return info.join(described, "request_id").select(
        "request_id", "study_id", "objective", "n_samples", "region_size", "best_prediction", "threshold",
        "centroid_x1", "centroid_x2", "centroid_x3", "pred_min", "pred_mean", "pred_max",
        "x1_min", "x1_max", "x2_min", "x2_max", "x3_min", "x3_max",
    )


def suggest_regions_for_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A region for every study of the clean trials, with the champion and default options."""
    net = networks(spark, tables_dir, [_require(alias_version(spark, tables_dir, "champion"), "champion")])[0]
    per_study = clean(spark, tables_dir).groupBy("study_id").agg(
        F.min_by(F.struct(*spec.DESCRIPTORS), F.col("trial_id")).alias("d")
    )
    d = [F.col(f"d.{c}") for c in spec.DESCRIPTORS]
    requests = per_study.select(
        "study_id",
        F.array(F.array(d[0], d[1]), F.array(d[2], d[3]), F.array(d[4], d[5])).alias("descriptors"),
        F.lit(spec.DEFAULT_N_SAMPLES).alias("n_samples"),
        F.lit(spec.DEFAULT_TOP_FRACTION).alias("top_fraction"),
        F.lit(spec.DEFAULT_OBJECTIVE).alias("objective"),
        F.lit(spec.DEFAULT_SEED).cast("long").alias("seed"),
    )
    kept = suggest(requests, net, key="study_id")
    return describe_regions(kept, "study_id").select(
        "study_id", "region_size", "best_prediction", "threshold", "centroid_x1", "centroid_x2", "centroid_x3"
    )


BLEND_PROTOCOLS = ("v1", "v2")


def best_blends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blend to try first for every valid region request, under both live models and the closed form of each protocol."""
    aliases = versions_by_alias(table(spark, tables_dir, "models"))
    named = {alias: aliases[alias] for alias in ("champion", "challenger") if alias in aliases}
    nets = {n.version: n for n in networks(spark, tables_dir, list(named.values()))}
    scorers: dict[str, Scorer] = {alias: nets[version] for alias, version in named.items()}
    scorers |= {protocol: surface.response(F.lit(protocol)) for protocol in BLEND_PROTOCOLS}
    requests = contracts.validate_region_requests(table(spark, tables_dir, "region_requests")).where("valid")
    found = [blends.best_blends(requests, scorer).withColumn("scorer", F.lit(name)) for name, scorer in scorers.items()]
    return reduce(DataFrame.unionByName, found).select("request_id", "scorer", "objective", *spec.FRACTIONS, "score")


def pick_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored model and past study: had only the trials it ranks best been run, would the best blend be among them?"""
    keys = ["study_id", "trial_id", "batch_id", "y"]
    scored = predict_long(clean(spark, tables_dir), networks(spark, tables_dir), keys, symmetric=True)
    return backtest.pick_backtest(scored, table(spark, tables_dir, "models"))
