"""Per-batch monitoring: input drift and model degradation of every batch against its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators.history import history_drift, value_counts
from mixspark.operators.network import Network, fail_if_not_finite, score_one

MONITOR_SCHEMA = (
    "batch_id bigint, status string, n_reference bigint, n_current bigint, drift_share double, "
    "dataset_drift boolean, rmse_reference double, rmse_current double, ratio double"
)


def error_sums(clean: DataFrame, net: Network) -> DataFrame:
    """batch_id, n, sse: rows and squared errors of the model's order-averaged predictions. Sums of separate rows add up."""
    sq = (F.col("prediction") - F.col("y")) * (F.col("prediction") - F.col("y"))
    scored = clean.select("batch_id", "y", fail_if_not_finite(score_one(net, True), net.version).alias("prediction"))
    return scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("sse"))


def batch_monitor(
    clean: DataFrame, net: Network, psi_threshold: float = spec.PSI_THRESHOLD, share_threshold: float = spec.SHARE_THRESHOLD
) -> DataFrame:
    """Per batch: drift and the model's degradation against all lower batches, in one job."""
    return monitor_state(value_counts(clean, spec.DESCRIPTORS), error_sums(clean, net), psi_threshold, share_threshold)


def monitor_state(
    counts: DataFrame, per_batch: DataFrame, psi_threshold: float = spec.PSI_THRESHOLD, share_threshold: float = spec.SHARE_THRESHOLD
) -> DataFrame:
    """The monitor table from value counts and error sums of every batch; no trial is read or scored again.

    A batch's reference errors are those of lower batches, accumulated with a
    window on the small per-batch table.
    """
    per_column = history_drift(counts, psi_threshold)
    share = per_column.groupBy("batch_id").agg(F.avg(F.col("drifted").cast("double")).alias("drift_share"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    hist = per_batch.select(
        "batch_id", "n", "sse",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_ref"), F.sum("sse").over(before).alias("sse_ref"),
    )
    joined = hist.join(share, "batch_id", "left")
    applicable = F.col("n_ref") > 0
    rmse_ref = F.sqrt(F.try_divide(F.col("sse_ref"), F.col("n_ref").cast("double")))
    rmse_cur = F.sqrt(F.col("sse") / F.col("n"))
    drift_share = F.coalesce(F.col("drift_share"), F.lit(0.0))
    return joined.select(
        "batch_id",
        F.when(applicable, F.lit("ok")).otherwise(F.lit("not_applicable")).alias("status"),
        F.col("n_ref").cast("long").alias("n_reference"),
        F.col("n").cast("long").alias("n_current"),
        F.when(applicable, drift_share).alias("drift_share"),
        F.when(applicable, drift_share >= F.lit(share_threshold)).alias("dataset_drift"),
        F.when(applicable, rmse_ref).alias("rmse_reference"),
        F.when(applicable, rmse_cur).alias("rmse_current"),
        F.when(applicable, F.try_divide(rmse_cur, rmse_ref)).alias("ratio"),
    )
