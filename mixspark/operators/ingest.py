"""Cleaning raw trial deliveries into the clean, batch-partitioned trial table.

Raw deliveries repeat rows, leave protocols blank and carry defects. The
clean table keeps each trial once, fills a blank protocol from the batch
calendar, and keeps only rows that pass every field rule; the others go to a
quarantine table with the checks they failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark import spec
from mixspark.functions.joins import small_side
from mixspark.operators.contracts import check_batch_keys, field_failures
from mixspark.sources.tables import TRIALS_SCHEMA

CLEAN_COLUMNS = [
    "trial_id", "study_id", "run_id", "batch_id", "protocol", "family", "lab_site",
    *spec.FEATURES, "y", "measured_at", "ingested_at", "note",
]


CLEAN_SCHEMA = T.StructType([TRIALS_SCHEMA[name] for name in CLEAN_COLUMNS])


def batch_protocols(batch_log: DataFrame) -> DataFrame:
    """batch_id -> protocol named by the calendar (null when it names none)."""
    return batch_log.select("batch_id", F.col("protocol").alias("batch_protocol")).dropDuplicates(["batch_id"])


def fill_protocol(trials: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Give a row with no protocol its batch's protocol, or the default when there is none.

    The calendar has one row per batch, so it is broadcast after a size check.
    """
    calendar = small_side(batch_protocols(batch_log))
    joined = trials.join(calendar, on="batch_id", how="left")
    filled = F.coalesce(F.col("protocol"), F.col("batch_protocol"), F.lit(spec.DEFAULT_PROTOCOL))
    return joined.withColumn("protocol", filled).select(*trials.columns)


def union_batches(batches: list[DataFrame], batch_log: DataFrame) -> DataFrame:
    """UNION ALL of trial batches, defaulting a missing protocol from the calendar."""
    stacked = batches[0]
    for b in batches[1:]:
        stacked = stacked.unionByName(b, allowMissingColumns=True)
    return fill_protocol(stacked, batch_log)


def with_failures(trials: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Distinct trials with the protocol filled and a `failures` array column."""
    # Copies of a trial share its batch; naming it lets a filter on batches reach the scan.
    distinct_rows = trials.dropDuplicates(["trial_id", "batch_id"])
    filled = fill_protocol(distinct_rows, batch_log)
    return filled.withColumn("failures", field_failures(filled))


def clean_trials(trials: DataFrame, batch_log: DataFrame) -> DataFrame:
    """The clean trial table: each trial once, protocol filled, every rule passed."""
    checked = with_failures(trials, batch_log)
    return checked.where(F.size("failures") == 0).select(*CLEAN_COLUMNS)


def quarantine_trials(trials: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Distinct failing trials with the checks they failed."""
    checked = with_failures(trials, batch_log)
    return checked.where(F.size("failures") > 0).select(*CLEAN_COLUMNS, "failures")


def ingest_trials(trials: DataFrame, batch_log: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean, quarantine and multi-batch-study tables under `out_dir`.

    The classified rows are computed once and written twice (clean and
    quarantine) from a checkpointed table, so the raw scan and the dedupe
    shuffle run once. Every table is written with mode overwrite, so a rerun
    replaces, never duplicates. The clean table is partitioned by batch_id.
    """
    checked = with_failures(trials, batch_log).checkpoint(eager=True)
    paths = {
        "clean": f"{out_dir}/clean",
        "quarantine": f"{out_dir}/quarantine",
        "multi_batch_studies": f"{out_dir}/multi_batch_studies",
    }
    (
        checked.where(F.size("failures") == 0)
        .select(*CLEAN_COLUMNS)
        # Rows of a batch go to few tasks (split further when a batch is large), so each
        # batch partition gets a few well-sized files rather than one file per task.
        .hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .partitionBy("batch_id")
        .parquet(paths["clean"])
    )
    checked.where(F.size("failures") > 0).select(*CLEAN_COLUMNS, "failures").write.mode("overwrite").parquet(
        paths["quarantine"]
    )
    check_batch_keys(trials).write.mode("overwrite").parquet(paths["multi_batch_studies"])
    return paths


def read_clean(spark, clean_path: str) -> DataFrame:
    """Read a written clean table back with its declared types and column order.

    Without them the partition column, batch_id, would come back as an int.
    """
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)
