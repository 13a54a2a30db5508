"""Jobs over the trial table: contracts, ingestion, batches and features.

Each job takes a session and the folder holding the tables and returns a
DataFrame (writing jobs also write their tables and return what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators import contracts, features, ingest, manifest, splits, text_records
from mixspark.operators.network import load_networks, versions_by_alias
from mixspark.plans.common import clean, table
from mixspark.session import scratch_path
from mixspark.sources.tables import TRIALS_SCHEMA, read_raw, table_path


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema problems of the raw trial file (empty when it conforms)."""
    return contracts.conform_schema(read_raw(spark, table_path(tables_dir, "trials")))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_columns(table(spark, tables_dir, "trials"))


def check_composition_sum(spark: SparkSession, tables_dir: str, tolerance: float = spec.SUM_TOLERANCE) -> DataFrame:
    return contracts.check_composition_sum(table(spark, tables_dir, "trials"), tolerance)


def validate_experiments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every failed check of every trial; both these rows and their number per check are written to `out_dir`."""
    out_dir = out_dir or scratch_path(spark, "validation")
    contracts.validate_experiments(table(spark, tables_dir, "trials")).write.mode("overwrite").parquet(f"{out_dir}/failures")
    failures = spark.read.parquet(f"{out_dir}/failures")
    contracts.failure_summary(failures).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return failures


def check_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_batch_keys(table(spark, tables_dir, "trials"))


def check_study_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_study_descriptors(clean(spark, tables_dir))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trial row with its protocol defaulted from the batch calendar."""
    stacked = ingest.union_batches([table(spark, tables_dir, "trials")], table(spark, tables_dir, "batch_log"))
    return stacked.select("trial_id", "batch_id", "protocol")


def ingest_trials(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean, quarantine and multi-batch-study tables; return the clean table as written."""
    out_dir = out_dir or scratch_path(spark, "ingest")
    raw = table(spark, tables_dir, "trials")
    problems = contracts.conform_schema(read_raw(spark, table_path(tables_dir, "trials"))).where(
        F.col("kind").isin("missing", "extra")
    )
    bad = problems.collect()
    if bad:
        raise ValueError(f"trial file does not conform: {[tuple(r) for r in bad]}")
    paths = ingest.ingest_trials(raw, table(spark, tables_dir, "batch_log"), out_dir)
    return ingest.read_clean(spark, paths["clean"])


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.batch_summary(clean(spark, tables_dir))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.manifest_reconciliation(table(spark, tables_dir, "batch_log"), clean(spark, tables_dir))


def assign_splits(
    spark: SparkSession, tables_dir: str, val_frac: float = 0.15, test_frac: float = 0.15, seed: int = 17, out_dir: str | None = None
) -> DataFrame:
    """The split of every study; also writes the clean trials with their split to `out_dir`/processed, partitioned by it."""
    out_dir = out_dir or scratch_path(spark, "splits")
    trials = clean(spark, tables_dir)
    splits.assign_splits(trials, val_frac, test_frac, seed).write.mode("overwrite").parquet(f"{out_dir}/studies")
    assigned = spark.read.parquet(f"{out_dir}/studies")
    processed = splits.with_splits(trials, assigned)
    processed.hint("rebalance", "split").write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/processed")
    return assigned


def reference_current(spark: SparkSession, tables_dir: str, batch: int | None = None) -> DataFrame:
    return splits.reference_current(clean(spark, tables_dir), batch).select("trial_id", "batch_id", "side")


def select_features(spark: SparkSession, tables_dir: str, feature_list: list[str] | None = None) -> DataFrame:
    return features.select_features(clean(spark, tables_dir), feature_list)


def augment_permutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.augment_permutations(clean(spark, tables_dir))


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_scaler(clean(spark, tables_dir))


def fit_pooled_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.fit_pooled_scaler(clean(spark, tables_dir))


def apply_scaler(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """Standardise clean trials with a stored model's scaler (default: the champion)."""
    models = table(spark, tables_dir, "models")
    version = model_version or versions_by_alias(models)["champion"]
    (net,) = load_networks(models, table(spark, tables_dir, "net_weights"), [version])
    return features.apply_scaler(clean(spark, tables_dir), list(net.features), list(net.mean), list(net.std))


def import_text_trials(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Trials from records of text, each column in its declared type; records that do not convert stay under `out_dir`."""
    converted, _ = text_records.import_records(records, TRIALS_SCHEMA, out_dir or scratch_path(records.sparkSession, "text-trials"))
    return converted
