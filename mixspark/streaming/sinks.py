"""Idempotent appends for micro-batches.

`foreachBatch` runs a micro-batch at least once: after a failure or a
restart the same input may be processed again. Each append therefore first
drops keys already present in the target table, reading only the target's
partitions that the micro-batch touches (copies of a row share their
partition value), so a replay adds nothing and the check stays bounded as
the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PARTITIONS_PER_BATCH = 10_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Marker files say nothing: a crash may come before one is written, and a cluster may not write them.
    return fs.exists(hadoop_path) and any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(hadoop_path))


def append_new(rows: DataFrame, target: str, key: str, partition_col: str) -> int:
    """Append rows whose `key` is not yet in `target` (partitioned by `partition_col`).

    Rows are deduplicated on the key within the micro-batch, anti-joined
    with the target's touched partitions, and appended, all in one pass: the
    files that the join reads are listed before any is added. Returns the
    number of rows appended, counted in the target.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates([key])
    touched, before = F.lit(True), 0
    if _exists(spark, target):
        parts = [r[0] for r in rows.select(partition_col).distinct().limit(MAX_PARTITIONS_PER_BATCH + 1).collect()]
        if len(parts) <= MAX_PARTITIONS_PER_BATCH:  # with more, naming them saves nothing: read them all
            non_null = [p for p in parts if p is not None]
            touched = F.col(partition_col).isin(non_null) if non_null else F.lit(False)
            if len(non_null) < len(parts):
                touched = touched | F.col(partition_col).isNull()
        existing = spark.read.schema(rows.schema).parquet(target).where(touched)
        before = existing.count()
        fresh = fresh.join(existing.select(key), on=key, how="left_anti")
    fresh.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(target)
    return spark.read.schema(rows.schema).parquet(target).where(touched).count() - before
