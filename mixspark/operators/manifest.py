"""Batches: summaries, reconciliation with the batch calendar, and appending a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators.ingest import CLEAN_COLUMNS, with_failures

APPEND_COLUMNS = ["trial_id", "study_id", "batch_id", "protocol", "family", "x1", "x2", "x3", "y"]


def batch_summary(clean: DataFrame) -> DataFrame:
    """Per batch and overall (batch_id null): batches, studies, rows and sorted families."""
    return clean.rollup("batch_id").agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct("study_id").alias("n_studies"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("family")).alias("families"),
    )


def manifest_reconciliation(batch_log: DataFrame, clean: DataFrame) -> DataFrame:
    """Planned protocol, families and size of each batch against what arrived (full outer by batch_id)."""
    seen = clean.groupBy("batch_id").agg(
        F.sort_array(F.collect_set("protocol")).alias("seen_protocols"),
        F.sort_array(F.collect_set("family")).alias("seen_families"),
        F.count_distinct("study_id").alias("n_studies"),
        F.lit(True).alias("_seen"),
    )
    plan = batch_log.select("batch_id", "protocol", "families", "planned_studies", F.lit(True).alias("_planned"))
    joined = plan.join(seen, on="batch_id", how="full_outer")
    empty = F.array().cast("array<string>")
    planned_protocol = F.coalesce(F.col("protocol"), F.lit(spec.DEFAULT_PROTOCOL))
    seen_protocols = F.coalesce(F.col("seen_protocols"), empty)
    seen_families = F.coalesce(F.col("seen_families"), empty)
    unplanned = F.sort_array(F.array_except(seen_families, F.coalesce(F.col("families"), empty)))
    in_both = F.col("_planned").isNotNull() & F.col("_seen").isNotNull()
    ok = in_both & (seen_protocols == F.array(planned_protocol)) & (F.size(unplanned) == 0)
    return joined.select(
        "batch_id",
        planned_protocol.alias("planned_protocol"),
        seen_protocols.alias("seen_protocols"),
        seen_families.alias("seen_families"),
        "planned_studies",
        F.coalesce(F.col("n_studies"), F.lit(0)).cast("long").alias("n_studies"),
        unplanned.alias("unplanned_families"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def next_batch_id(existing: DataFrame) -> int:
    """1 + the highest batch id of the existing table, 0 when it is empty."""
    top = existing.agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


def check_calendar(batch_log: DataFrame, batch: int) -> None:
    """Refuse a batch whose calendar row names an unknown family or protocol; no protocol means the default."""
    for row in batch_log.where(F.col("batch_id") == F.lit(batch)).select("families", "protocol").distinct().collect():
        unknown = sorted(str(f) for f in set(row["families"] or []) - set(spec.FAMILIES))
        if unknown:
            raise ValueError(f"batch {batch} is planned with unknown families: {unknown}")
        if row["protocol"] is not None and row["protocol"] not in spec.PROTOCOLS:
            raise ValueError(f"batch {batch} is planned with an unknown protocol: {row['protocol']}")


def append_batch(
    existing: DataFrame, new_rows: DataFrame, batch_log: DataFrame, batch: int, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Clean the newly arrived rows of `batch` and append them under the next batch id.

    Fails, and writes nothing, when the calendar plans the batch with unknown families
    or protocols, or when it has no clean rows. Rows that break a rule go to
    `quarantine_path` with the checks they failed. Trials already in the table (same
    trial_id) are left out, so a replay of the same batch appends nothing. With
    `clean_path`, the rows are appended to that batch-partitioned table; the appended
    rows are returned either way.
    """
    check_calendar(batch_log, batch)
    checked = with_failures(new_rows, batch_log).checkpoint(eager=True)
    cleaned = checked.where(F.size("failures") == 0)
    if cleaned.isEmpty():
        raise ValueError("refusing to append an empty batch")
    new_id = next_batch_id(existing)
    fresh = cleaned.join(existing.select("trial_id"), on="trial_id", how="left_anti").withColumn("batch_id", F.lit(new_id).cast("long"))
    fresh = fresh.checkpoint(eager=True)
    if quarantine_path is not None:
        # One batch's failures are one folder, so a replay writes the same rows again.
        failing = checked.where(F.size("failures") > 0).select(*CLEAN_COLUMNS, "failures")
        failing.write.mode("overwrite").parquet(f"{quarantine_path}/source_batch={batch}")
    if clean_path is not None:
        fresh.select(*existing.columns).hint("rebalance", "batch_id").write.mode("append").partitionBy("batch_id").parquet(clean_path)
    return fresh.select(*APPEND_COLUMNS)
