"""Structured Streaming jobs: scoring requests, ingesting trials, monitoring batches.

Each job reads a folder of arriving Parquet files as a stream (declared
schema, a bounded number of files per micro-batch), keeps its progress in a
checkpoint folder, and writes with `foreachBatch` through idempotent appends
(`sinks.append_new`), so a restart or a replayed micro-batch adds no row
twice. History lives in the written tables, so no state store is needed:
late rows simply land in their own batch partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixspark import spec
from mixspark.operators.history import value_counts
from mixspark.operators.ingest import CLEAN_COLUMNS, read_clean, with_failures
from mixspark.operators.monitoring import error_sums, monitor_state
from mixspark.operators.network import Network
from mixspark.plans.model_jobs import score_requests
from mixspark.sources.tables import FORMULATION_REQUESTS_SCHEMA, TRIALS_SCHEMA
from mixspark.streaming.sinks import append_new

SCORED_COLUMNS = ["request_id", "received_at", "status", "model_version", "prediction"]


def _source(spark: SparkSession, source_dir: str, schema, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------------ scoring


def stream_scoring(
    spark: SparkSession, source_dir: str, nets: list[Network], aliases: dict[str, str], sink: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Score formulation requests as files arrive; the networks are loaded once, before the stream starts.

    The sink is partitioned by the day a request was received; a retried
    request (same request_id, same received_at) is appended once.
    """

    def handle(batch: DataFrame, _epoch: int) -> None:
        scored = score_requests(batch, nets, aliases).withColumn("received_date", F.to_date("received_at"))
        append_new(scored, sink, "request_id", "received_date")

    return _run(_source(spark, source_dir, FORMULATION_REQUESTS_SCHEMA, files_per_trigger), handle, checkpoint, available_now)


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*SCORED_COLUMNS)


# --------------------------------------------------------------- ingestion


def ingest_micro_batch(batch: DataFrame, batch_log: DataFrame, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Classify one micro-batch of raw trials and append clean and failing rows, each trial once."""
    checked = with_failures(batch, batch_log).checkpoint(eager=True)
    n_clean = append_new(checked.where(F.size("failures") == 0).select(*CLEAN_COLUMNS), clean_path, "trial_id", "batch_id")
    n_bad = append_new(
        checked.where(F.size("failures") > 0).select(*CLEAN_COLUMNS, "failures"), quarantine_path, "trial_id", "batch_id"
    )
    return n_clean, n_bad


def stream_ingest_trials(
    spark: SparkSession, source_dir: str, batch_log: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
    files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Validate and append arriving trials to the batch-partitioned clean table; quarantine the rest."""
    calendar = batch_log.cache()

    def handle(batch: DataFrame, _epoch: int) -> None:
        ingest_micro_batch(batch, calendar, clean_path, quarantine_path)

    return _run(_source(spark, source_dir, TRIALS_SCHEMA, files_per_trigger), handle, checkpoint, available_now)


# -------------------------------------------------------------- monitoring


def _update_state(spark: SparkSession, rows: DataFrame, path: str, schema: str) -> DataFrame:
    """Replace the batches of `rows` in the state table at `path`, and return the whole table."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_batch_monitor(
    spark: SparkSession, source_dir: str, batch_log: DataFrame, net: Network, clean_path: str, quarantine_path: str,
    monitor_path: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """For each micro-batch of arriving trials: validate, append, then refresh the per-batch monitor table.

    Two state tables beside the monitor table hold, for each batch, its counted values
    and its error sums. A micro-batch reads and scores the trials of the batches that it
    adds to, and replaces their state; the monitor table then comes from the state
    alone. Late rows so update every batch whose history they belong to, and a replay,
    also one after a crash between two writes, gives the same tables.
    """
    calendar = batch_log.cache()
    counts_schema = "column_name string, value double, c long, batch_id long"

    def handle(batch: DataFrame, _epoch: int) -> None:
        ingest_micro_batch(batch, calendar, clean_path, quarantine_path)
        touched = [r[0] for r in batch.select("batch_id").distinct().collect() if r[0] is not None]
        changed = read_clean(spark, clean_path).where(F.col("batch_id").isin(touched))
        counts = _update_state(spark, value_counts(changed, spec.DESCRIPTORS), f"{monitor_path}-values", counts_schema)
        errors = _update_state(spark, error_sums(changed, net), f"{monitor_path}-errors", "n long, sse double, batch_id long")
        monitor_state(counts, errors).write.mode("overwrite").parquet(monitor_path)

    return _run(_source(spark, source_dir, TRIALS_SCHEMA, files_per_trigger), handle, checkpoint, available_now)
