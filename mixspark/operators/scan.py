"""Exact running totals without a single-task window.

A window ordered over a whole group puts that group through one task. Here
each group's ordering value is first cut into buckets at approximate
quantiles (a small, mergeable sketch), the running sum runs inside each
(group, bucket), and each bucket adds the exact total of the buckets before
it. The result is exact; only the bucket sizes depend on the sketch.

The number of buckets follows the largest group: about one million rows per
bucket, so groups that fit one task take a plain window with no sketch at
all, and a group of billions of rows is cut into thousands of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.functions.joins import small_side

ROWS_PER_BUCKET = 1_000_000
# Bucket bounds are broadcast only while groups x buckets stays under this many values.
BROADCAST_BOUND_VALUES = 5_000_000


def bucket_count(df: DataFrame, groups: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets needed so the largest group's buckets hold about `rows_per_bucket` rows each."""
    largest = df.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-int(largest) // rows_per_bucket))


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    sum_cols: list[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """Add `run_<c>` (inclusive running sum over `order_cols` within the group) and `total_<c>`.

    Rows must be unique per (group_cols, order_cols). Buckets are cut on the
    first order column, so equal values always share a bucket. `n_buckets`
    defaults to `bucket_count` of the data.
    """
    groups = list(group_cols) or ["_g"]
    data = df if group_cols else df.withColumn("_g", F.lit(0))
    lead = order_cols[0]
    if n_buckets is None:
        n_buckets = bucket_count(data, groups)
    if n_buckets <= 1:
        window = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*groups)
        return data.select(
            *df.columns,
            *[F.sum(c).over(window).alias(f"run_{c}") for c in sum_cols],
            *[F.sum(c).over(whole).alias(f"total_{c}") for c in sum_cols],
        )

    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 10 * n_buckets)
    bounds = data.groupBy(*groups).agg(F.percentile_approx(F.col(lead).cast("double"), probs, accuracy).alias("_bounds"))
    with_bounds = data.join(small_side(bounds, max(1, BROADCAST_BOUND_VALUES // n_buckets)), on=groups, how="inner")
    bucketed = with_bounds.withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(lead).cast("double")))
    ).drop("_bounds")

    inner = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *[F.sum(c).over(inner).alias(f"_local_{c}") for c in sum_cols])

    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
    )
    joined = local.join(small_side(offsets), on=[*groups, "_bucket"], how="inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"run_{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )
    return out
