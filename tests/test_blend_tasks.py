"""The blends of many requests are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from mixspark.operators.blends import best_blends


def test_requests_are_spread_over_tasks(spark):
    requests = spark.range(40).select(
        F.col("id").alias("request_id"), F.lit("maximize").alias("objective"),
        F.array(*[F.array(F.lit(0.1), F.lit(0.2))] * 3).alias("descriptors"),
    )
    # The number of the task serves as the score.
    found = best_blends(requests, F.spark_partition_id()).toPandas()
    assert len(found) == 40
    assert found["score"].nunique() > 1
