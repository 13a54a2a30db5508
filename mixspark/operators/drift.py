"""Distribution drift between a reference and a current side, for many columns at once.

Every comparison runs on one long table `(keys..., side, column_name, value)`
where `keys` name independent comparisons (none for one comparison,
`lab_site` for one comparison per site; the history of every batch has its own
module, `history`). Values are first counted per (keys, column, value) on each side, a
partial aggregate that collapses the many repeated descriptor values before
any shuffle. Everything after that works on the counted distinct values:

* exact interpolated quantiles and the KS statistic come from running counts
  computed by the two-level scan in `scan.py`, never a one-task window;
* bins are found by comparing each value with the (small, broadcast) edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.functions.joins import small_side
from mixspark.operators.scan import running_totals

REFERENCE, CURRENT = "reference", "current"


# ------------------------------------------------------------------ inputs


def to_long(df: DataFrame, columns: list[str], keys: list[str], side: Column) -> DataFrame:
    """Unpivot `columns` to (keys..., side, column_name, value), dropping null and NaN per column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(*keys, side.alias("side"), F.inline(cells))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def side_counts(long: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., column_name, value, c_ref, c_cur): rows of each side per distinct value."""
    return long.groupBy(*keys, "column_name", "value").agg(
        F.sum((F.col("side") == REFERENCE).cast("long")).alias("c_ref"),
        F.sum((F.col("side") == CURRENT).cast("long")).alias("c_cur"),
    )


# --------------------------------------------------------------- statistics


def with_running_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add run_c_ref, run_c_cur (values <= this one) and total_c_ref, total_c_cur per (keys, column)."""
    return running_totals(counts, [*keys, "column_name"], ["value"], ["c_ref", "c_cur"])


def ks_statistic(running: DataFrame, keys: list[str]) -> DataFrame:
    """Largest gap between the two right-continuous ECDFs; null when a side is empty."""
    gap = F.abs(F.try_divide(F.col("run_c_ref"), F.col("total_c_ref")) - F.try_divide(F.col("run_c_cur"), F.col("total_c_cur")))
    both = (F.col("total_c_ref") > 0) & (F.col("total_c_cur") > 0)
    return running.groupBy(*keys, "column_name").agg(F.max(F.when(both, gap)).alias("ks"))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation written as NumPy does, so edges agree bit for bit."""
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def quantile_edges(running: DataFrame, keys: list[str], bins: int = spec.PSI_BINS) -> DataFrame:
    """Deduplicated interpolated reference quantiles at p = i/bins; outer edges become -inf/+inf.

    The order statistics at positions floor((n-1)p) and ceil((n-1)p) are
    read from the reference running counts: a distinct value with count c
    and running count r holds positions r-c .. r-1. Columns with fewer than
    three distinct edges keep their finite edges (and get PSI 0).
    """
    probs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    ref = running.where(F.col("c_ref") > 0).select(
        *keys, "column_name", "value", "c_ref", "run_c_ref", "total_c_ref", F.posexplode(probs).alias("i", "p")
    )
    pos = (F.col("total_c_ref") - 1).cast("double") * F.col("p")
    lo = F.floor(pos)
    hi = F.ceil(pos)
    first = F.col("run_c_ref") - F.col("c_ref")
    last = F.col("run_c_ref") - 1
    hits = ref.select(
        *keys, "column_name", "i", (pos - lo).alias("t"),
        F.when((lo >= first) & (lo <= last), F.col("value")).alias("v_lo"),
        F.when((hi >= first) & (hi <= last), F.col("value")).alias("v_hi"),
    ).where(F.col("v_lo").isNotNull() | F.col("v_hi").isNotNull())
    per_p = hits.groupBy(*keys, "column_name", "i").agg(
        F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"), F.max("t").alias("t")
    )
    q = per_p.select(*keys, "column_name", _lerp(F.col("v_lo"), F.col("v_hi"), F.col("t")).alias("q"))
    distinct_edges = q.groupBy(*keys, "column_name").agg(F.array_sort(F.collect_set("q")).alias("e"))
    n = F.size("e")
    opened = F.when(
        n >= 3,
        F.concat(F.array(F.lit(float("-inf"))), F.slice("e", 2, n - 2), F.array(F.lit(float("inf")))),
    ).otherwise(F.col("e"))
    return distinct_edges.select(*keys, "column_name", opened.alias("edges"), n.alias("n_edges"))


def bin_shares(counts: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Share of each side per bin [edges[k], edges[k+1]), floored at 1e-6; empty bins included.

    Only columns with at least three distinct edges have bins. The edges
    table has one short row per (keys, column), so it is broadcast after a
    size check; bins are found by counting inner edges <= value.
    """
    usable = edges.where(F.col("n_edges") >= 3)
    joined = counts.join(small_side(usable), on=[*keys, "column_name"], how="inner")
    inner = F.slice("edges", 2, F.col("n_edges") - 2)
    binned = joined.select(
        *keys, "column_name", F.size(F.filter(inner, lambda e: e <= F.col("value"))).alias("bin_id"), "c_ref", "c_cur"
    )
    per_bin = binned.groupBy(*keys, "column_name", "bin_id").agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    all_bins = usable.select(
        *keys, "column_name", "edges", F.posexplode(F.sequence(F.lit(0), F.col("n_edges") - 2)).alias("_p", "bin_id")
    ).select(
        *keys, "column_name", F.col("bin_id").cast("int").alias("bin_id"),
        F.element_at("edges", F.col("bin_id") + 1).alias("lo"),
        F.element_at("edges", F.col("bin_id") + 2).alias("hi"),
    )
    side_totals = counts.groupBy(*keys, "column_name").agg(F.sum("c_ref").alias("t_ref"), F.sum("c_cur").alias("t_cur"))
    full = all_bins.join(per_bin, on=[*keys, "column_name", "bin_id"], how="left").join(
        side_totals, on=[*keys, "column_name"], how="left"
    )
    floor = F.lit(spec.SHARE_FLOOR)
    return full.select(
        *keys, "column_name", "bin_id", "lo", "hi",
        F.greatest(F.try_divide(F.coalesce(F.col("n_ref"), F.lit(0)).cast("double"), F.col("t_ref").cast("double")), floor).alias("ref_share"),
        F.greatest(F.try_divide(F.coalesce(F.col("n_cur"), F.lit(0)).cast("double"), F.col("t_cur").cast("double")), floor).alias("cur_share"),
    )


def psi(counts: DataFrame, edges: DataFrame, shares: DataFrame, keys: list[str]) -> DataFrame:
    """PSI per (keys, column): sum of (cur - ref) * ln(cur / ref) over bins.

    0 with fewer than three distinct edges; null when either side is empty.
    """
    totals = counts.groupBy(*keys, "column_name").agg(F.sum("c_ref").alias("t_ref"), F.sum("c_cur").alias("t_cur"))
    summed = shares.groupBy(*keys, "column_name").agg(
        F.sum((F.col("cur_share") - F.col("ref_share")) * F.log(F.col("cur_share") / F.col("ref_share"))).alias("s")
    )
    joined = totals.join(edges.select(*keys, "column_name", "n_edges"), on=[*keys, "column_name"], how="left").join(
        summed, on=[*keys, "column_name"], how="left"
    )
    value = (
        F.when((F.col("t_ref") == 0) | (F.col("t_cur") == 0), F.lit(None).cast("double"))
        .when(F.coalesce(F.col("n_edges"), F.lit(0)) < 3, F.lit(0.0))
        .otherwise(F.col("s"))
    )
    return joined.select(*keys, "column_name", value.alias("psi"))


def drift_statistics(counts: DataFrame, keys: list[str], bins: int = spec.PSI_BINS) -> dict[str, DataFrame]:
    """Edges, bin shares, PSI and KS of every (keys, column) from side counts.

    The counted distinct values are far fewer than rows and feed every
    statistic, so they and their running counts are checkpointed once
    (lineage cut, computed once) before the four statistics branch off.
    """
    counts = counts.checkpoint(eager=True)
    running = with_running_counts(counts, keys).checkpoint(eager=True)
    edges = quantile_edges(running, keys, bins)
    shares = bin_shares(counts, edges, keys)
    return {
        "counts": counts,
        "edges": edges,
        "shares": shares,
        "psi": psi(counts, edges, shares, keys),
        "ks": ks_statistic(running, keys),
    }


def column_drift(psi_df: DataFrame, ks_df: DataFrame, keys: list[str], threshold: float = spec.PSI_THRESHOLD) -> DataFrame:
    """(keys..., column_name, psi, ks, drifted): drifted = psi >= threshold, false when psi is null."""
    joined = psi_df.join(ks_df, on=[*keys, "column_name"], how="full_outer")
    drifted = F.coalesce(F.col("psi") >= F.lit(threshold), F.lit(False))
    return joined.select(*keys, "column_name", "psi", "ks", drifted.alias("drifted"))


# ------------------------------------------------------------- categories


def new_categories(df: DataFrame, columns: list[str], side: Column, keys: list[str] | None = None) -> DataFrame:
    """(keys..., column_name, new_values): sorted values seen on the current side only.

    An EXCEPT written as one grouped aggregate over distinct (column, value)
    pairs; columns with nothing new give no row.
    """
    keys = keys or []
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(*keys, side.alias("side"), F.inline(cells)).where(F.col("value").isNotNull())
    seen = long.groupBy(*keys, "column_name", "value").agg(
        F.max((F.col("side") == CURRENT).cast("int")).alias("in_cur"),
        F.max((F.col("side") == REFERENCE).cast("int")).alias("in_ref"),
    )
    fresh = seen.where((F.col("in_cur") == 1) & (F.col("in_ref") == 0))
    return fresh.groupBy(*keys, "column_name").agg(F.sort_array(F.collect_list("value")).alias("new_values"))


# ------------------------------------------------------------ whole reports


def side_of(batch: int) -> Column:
    return F.when(F.col("batch_id") == F.lit(batch), F.lit(CURRENT)).when(F.col("batch_id") < F.lit(batch), F.lit(REFERENCE))


def compare_batch(clean: DataFrame, batch: int, columns: list[str], keys: list[str] | None = None) -> dict[str, DataFrame]:
    """All drift statistics of batch `batch` against every earlier batch."""
    keys = keys or []
    sided = clean.where(F.col("batch_id") <= F.lit(batch))
    long = to_long(sided, columns, keys, side_of(batch))
    counts = side_counts(long, keys)
    stats = drift_statistics(counts, keys)
    stats["long"] = long
    return stats


def dataset_drift(
    clean: DataFrame,
    batch: int,
    columns: list[str] | None = None,
    psi_threshold: float = spec.PSI_THRESHOLD,
    share_threshold: float = spec.SHARE_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """(summary row, per-column rows) of batch `batch` against all earlier batches."""
    columns = columns or spec.DESCRIPTORS
    stats = compare_batch(clean, batch, columns)
    per_column = column_drift(stats["psi"], stats["ks"], [], psi_threshold)
    sided = clean.where(F.col("batch_id") <= F.lit(batch))
    sizes = sided.agg(
        F.sum((F.col("batch_id") < batch).cast("long")).alias("n_reference"),
        F.sum((F.col("batch_id") == batch).cast("long")).alias("n_current"),
    )
    share = per_column.agg(F.coalesce(F.avg(F.col("drifted").cast("double")), F.lit(0.0)).alias("drift_share"))
    novel = new_categories(sided, list(spec.CATEGORICAL_COLUMNS), side_of(batch))
    novel_map = novel.agg(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct("column_name", "new_values"))),
            F.create_map().cast("map<string,array<string>>"),
        ).alias("new_categories")
    )
    one = F.lit(1).alias("_k")
    summary = (
        sizes.select("*", one)
        .join(share.select("*", one), on="_k")
        .join(novel_map.select("*", one), on="_k")
        .select(
            F.coalesce(F.col("n_reference"), F.lit(0)).cast("long").alias("n_reference"),
            F.coalesce(F.col("n_current"), F.lit(0)).cast("long").alias("n_current"),
            F.lit(psi_threshold).alias("psi_threshold"),
            F.lit(share_threshold).alias("share_threshold"),
            "drift_share",
            (F.col("drift_share") >= F.lit(share_threshold)).alias("dataset_drift"),
            "new_categories",
        )
    )
    return summary, per_column
