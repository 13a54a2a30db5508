"""Declared schemas and readers of the lab's Parquet tables.

Every table is read with its declared schema, so that a file with a missing
column fails at read time and extra columns are never picked up silently.
A folder of tables holds one `<name>.parquet` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mixspark import spec

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_PAIRS = T.ArrayType(T.ArrayType(_D))

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", _L),
        T.StructField("study_id", _S),
        T.StructField("run_id", _L),
        T.StructField("batch_id", _L),
        T.StructField("protocol", _S),
        T.StructField("family", _S),
        T.StructField("lab_site", _S),
    ]
    + [T.StructField(c, _D) for c in spec.FEATURES]
    + [
        T.StructField("y", _D),
        T.StructField("measured_at", _TS),
        T.StructField("ingested_at", _TS),
        T.StructField("note", _S),
    ]
)

FORMULATION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("received_at", _TS),
        T.StructField("model_alias", _S),
        T.StructField("composition", T.ArrayType(_D)),
        T.StructField("descriptors", _PAIRS),
    ]
)

REGION_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", _L),
        T.StructField("study_id", _S),
        T.StructField("received_at", _TS),
        T.StructField("descriptors", _PAIRS),
        T.StructField("n_samples", T.IntegerType()),
        T.StructField("top_fraction", _D),
        T.StructField("objective", _S),
        T.StructField("seed", _L),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", _L),
        T.StructField("opened_at", _TS),
        T.StructField("protocol", _S),
        T.StructField("families", T.ArrayType(_S)),
        T.StructField("planned_studies", T.IntegerType()),
        T.StructField("design_seed", _L),
    ]
)

MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", _S),
        T.StructField("created_at", _TS),
        T.StructField("alias", _S),
        T.StructField("trained_through_batch", _L),
        T.StructField("hidden", T.ArrayType(T.IntegerType())),
        T.StructField("features", T.ArrayType(_S)),
        T.StructField("scaler_mean", T.ArrayType(_D)),
        T.StructField("scaler_std", T.ArrayType(_D)),
    ]
)

NET_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", _S),
        T.StructField("layer", T.IntegerType()),
        T.StructField("weight", _PAIRS),
        T.StructField("bias", T.ArrayType(_D)),
    ]
)

EPOCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model_version", _S),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_rmse", _D),
        T.StructField("val_rmse", _D),
        T.StructField("logged_at", _TS),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", _S),
        T.StructField("metric", _S),
        T.StructField("value", _D),
    ]
)

SCHEMAS = {
    "trials": TRIALS_SCHEMA,
    "formulation_requests": FORMULATION_REQUESTS_SCHEMA,
    "region_requests": REGION_REQUESTS_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
    "models": MODELS_SCHEMA,
    "net_weights": NET_WEIGHTS_SCHEMA,
    "epoch_log": EPOCH_LOG_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema; a column that its files lack is an error.

    Spark itself would fill such a column with nulls.
    """
    path = table_path(tables_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw file with whatever schema it carries (for schema conformance checks)."""
    return spark.read.parquet(path)
