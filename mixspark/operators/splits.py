"""Grouped splits: whole studies go to train, val or test, never single trials.

Studies are ranked by a hash of (seed, study_id), so the assignment depends
only on the seed and the keys, never on partitioning or row order, and the
split sizes are exact counts of studies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.functions.joins import small_side
from mixspark.operators.scan import running_totals

SPLITS = ("train", "val", "test")
# Largest study assignment broadcast to the join with trial rows.
MAX_BROADCAST_STUDIES = 1_000_000


def split_sizes(n_studies: int, val_frac: float, test_frac: float) -> tuple[int, int, int]:
    """(n_val, n_test, n_train): val and test get max(1, round-half-even(N * frac))."""
    n_val = max(1, round(n_studies * val_frac))
    n_test = max(1, round(n_studies * test_frac))
    n_train = n_studies - n_val - n_test
    if n_train < 1:
        raise ValueError(f"no study left for training: {n_studies} studies, val {n_val}, test {n_test}")
    return n_val, n_test, n_train


def assign_splits(trials: DataFrame, val_frac: float = 0.15, test_frac: float = 0.15, seed: int = 17) -> DataFrame:
    """One row per study_id with its split.

    The studies are ranked by (xxhash64(seed, study_id), study_id) with an
    exact two-level running count, so no single task sees all studies. The
    distinct studies (one row each, far fewer than trials) are checkpointed
    once, so the count and the ranking do not rescan the trials.
    """
    keyed = (
        trials.select("study_id")
        .distinct()
        .withColumn("_h", F.xxhash64(F.lit(seed).cast("long"), F.col("study_id")))
        .withColumn("_one", F.lit(1))
        .checkpoint(eager=True)
    )
    n_val, n_test, _ = split_sizes(keyed.count(), val_frac, test_frac)
    ranked = running_totals(keyed, [], ["_h", "study_id"], ["_one"])
    rank = F.col("run__one") - 1
    split = F.when(rank < n_val, F.lit("val")).when(rank < n_val + n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select("study_id", split.alias("split"))


def with_splits(trials: DataFrame, assignment: DataFrame) -> DataFrame:
    """Trials with the split of their study (the processed table)."""
    return trials.join(small_side(assignment, MAX_BROADCAST_STUDIES), on="study_id", how="inner")


def split_counts(processed: DataFrame) -> DataFrame:
    """Distinct studies and rows per split present."""
    return processed.groupBy("split").agg(F.count_distinct("study_id").alias("n_studies"), F.count(F.lit(1)).alias("n_rows"))


def filter_split(processed: DataFrame, name: str = "test") -> DataFrame:
    return processed.where(F.col("split") == F.lit(name))


def newest_batch(trials: DataFrame) -> int | None:
    """Highest batch_id, a single scalar brought to the driver."""
    return trials.agg(F.max("batch_id")).first()[0]


def reference_current(trials: DataFrame, batch: int | None = None) -> DataFrame:
    """Rows of batch b tagged current, rows of earlier batches tagged reference; later ones dropped."""
    b = newest_batch(trials) if batch is None else batch
    kept = trials.where(F.col("batch_id") <= F.lit(b))
    side = F.when(F.col("batch_id") == F.lit(b), F.lit("current")).otherwise(F.lit("reference"))
    return kept.withColumn("side", side)
