"""Backtest: would the trials that a model ranks best have included the study's best blend?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.functions.columns import region_size
from mixspark.functions.joins import small_side
from mixspark.operators.scan import ROWS_PER_BUCKET, bucket_count, running_totals


def pick_backtest(
    scored: DataFrame, models: DataFrame, fraction: float = spec.DEFAULT_TOP_FRACTION, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Per model and study: its best measured y, and the best among the trials with the highest predictions.

    `scored` has model_version, study_id, trial_id, batch_id, y and prediction. The
    trials of a study are ranked exactly by (prediction, trial_id) in buckets of about
    `rows_per_bucket`, so a study that holds much of the table is never sorted by one task.
    """
    keys = ["model_version", "study_id"]
    rows = scored.select(*keys, "trial_id", "batch_id", "y", (-F.col("prediction")).alias("_worst"), F.lit(1).alias("_one"))
    rows = rows.checkpoint(eager=True)
    ranked = running_totals(rows, keys, ["_worst", "trial_id"], ["_one"], bucket_count(rows, keys, rows_per_bucket))
    size = region_size(F.col("total__one"), F.lit(fraction))
    per_study = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.max(size).cast("long").alias("n_picked"),
        F.max("y").alias("best_y"),
        F.max(F.when(F.col("run__one") <= size, F.col("y"))).alias("picked_best_y"),
        F.min("batch_id").alias("_first_batch"),
    )
    trained = small_side(models.select("model_version", "trained_through_batch"))
    return per_study.join(trained, "model_version").select(
        *keys, "n_trials", "n_picked", "best_y", "picked_best_y",
        (F.col("picked_best_y") == F.col("best_y")).alias("found"), (F.col("_first_batch") > F.col("trained_through_batch")).alias("unseen"),
    )
