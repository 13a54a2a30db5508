"""Drift of every batch against all batches before it, without copying any batch to later ones.

Distinct values are counted per batch and dealt into buckets by value. A bucket knows
how many rows of each batch lie below it, so one pass over its values gives the running
counts of all batches at once: a batch's own, and, added up over the batches before it,
those of its reference. Quantiles, KS and bin counts are exact. Work grows with the
counted values; only a few numbers for each batch and column reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.functions.joins import collect_small, small_side
from mixspark.operators.drift import CURRENT, to_long
from mixspark.operators.scan import BROADCAST_BOUND_VALUES, bucket_count

CELLS = 4_000_000  # values times batches that a task holds at a time
MAX_BATCHES = 100_000
KEYS = ["column_name", "bucket"]


def value_counts(clean: DataFrame, columns: list[str]) -> DataFrame:
    """batch_id, column_name, value, c: rows of each batch per distinct value. Counts of separate rows add up."""
    long = to_long(clean, columns, ["batch_id"], F.lit(CURRENT))
    return long.groupBy("batch_id", "column_name", "value").agg(F.count(F.lit(1)).alias("c"))


def _bucketed(counts: DataFrame, rows_per_bucket: int) -> DataFrame:
    n = bucket_count(counts, ["column_name"], rows_per_bucket)
    if n <= 1:
        return counts.withColumn("bucket", F.lit(0))
    cuts = [i / n for i in range(1, n)]
    bounds = counts.groupBy("column_name").agg(F.percentile_approx("value", cuts, max(10_000, 10 * n)).alias("_bounds"))
    near = counts.join(small_side(bounds, max(1, BROADCAST_BOUND_VALUES // n)), "column_name")
    return near.withColumn("bucket", F.size(F.filter("_bounds", lambda b: b < F.col("value")))).drop("_bounds")


def _offsets(bucketed: DataFrame, batches: list[int]) -> DataFrame:
    """Per column and bucket, by batch: rows in buckets below, and in the whole column."""
    own = bucketed.groupBy(*KEYS, "batch_id").agg(F.sum("c").alias("c"))
    grid = own.select(*KEYS).distinct().withColumn("batch_id", F.explode(F.lit(batches).cast("array<long>")))
    full = grid.join(own, [*KEYS, "batch_id"], "left").fillna(0, ["c"])
    whole = Window.partitionBy("column_name", "batch_id")
    below = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return full.select(*KEYS, "batch_id", F.coalesce(F.sum("c").over(below), F.lit(0)).alias("below"), F.sum("c").over(whole).alias("total"))


class _Bucket:
    """Running counts of a bucket: rows are its distinct values, columns the batches."""

    def __init__(self, values: pd.DataFrame, offsets: pd.DataFrame):
        offsets = offsets.sort_values("batch_id")
        self.batches, self.below, self.total = (offsets[c].to_numpy(np.int64) for c in ("batch_id", "below", "total"))
        self.values, row = np.unique(values["value"].to_numpy(np.float64), return_inverse=True)
        counts = np.zeros((len(self.values), len(self.batches)), np.int64)
        np.add.at(counts, (row, np.searchsorted(self.batches, values["batch_id"].to_numpy())), values["c"].to_numpy(np.int64))
        self.current = self.below + np.cumsum(counts, axis=0)
        self.reference = self.before(self.current)
        self.reference_below, self.reference_total = self.before(self.below), self.before(self.total)

    @staticmethod
    def before(counts: np.ndarray) -> np.ndarray:
        """Sums over the batches before each one."""
        return np.cumsum(counts, axis=-1) - counts


def _order_statistics(bins: int):
    """Per batch and quantile: the two values around it that lie in the bucket, and the bucket's largest gap."""

    def run(values: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        b = _Bucket(values, offsets)
        compared = (b.total > 0) & (b.reference_total > 0)
        gap = np.abs(b.reference / np.maximum(b.reference_total, 1) - b.current / np.maximum(b.total, 1)).max(axis=0)
        frames = []
        for i in range(bins + 1):
            place = (b.reference_total - 1) * (i / bins)
            found = {"low": np.floor(place), "high": np.ceil(place)}
            for name, at in found.items():
                inside = (b.reference_below <= at) & (at < b.reference[-1])
                row = np.minimum((b.reference <= at).sum(axis=0), len(b.values) - 1)
                found[name] = np.where(inside, b.values[row], np.nan)
            frames.append(pd.DataFrame({"batch_id": b.batches, "i": i, "t": place - np.floor(place), "gap": gap, **found})[compared])
        return pd.concat(frames).assign(column_name=values["column_name"].iloc[0])[["column_name", "batch_id", "i", "t", "gap", "low", "high"]]

    return run


def _edges(found: pd.DataFrame) -> np.ndarray:
    """Distinct interpolated quantiles, the same to the last bit as NumPy's."""
    low, high, t = (found[c].to_numpy(np.float64) for c in ("low", "high", "t"))
    step = high - low
    return np.unique(np.where(t >= 0.5, high - step * (1 - t), low + step * t))


def _counts_below(inner: dict[tuple[str, int], np.ndarray]):
    """Per batch and inner edge: rows of the bucket under the edge, of the batch and of its reference."""

    def run(values: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        b, name, rows = _Bucket(values, offsets), values["column_name"].iloc[0], []
        for j, batch in enumerate(b.batches.tolist()):
            edges = inner.get((name, batch), ())
            for k, row in enumerate(np.searchsorted(b.values, edges, side="left")):
                if row:
                    rows.append((name, batch, k, b.current[row - 1, j] - b.below[j], b.reference[row - 1, j] - b.reference_below[j]))
        return pd.DataFrame(rows, columns=["column_name", "batch_id", "k", "n_cur", "n_ref"])

    return run


def psi_of_counts(current: np.ndarray, reference: np.ndarray) -> float:
    """PSI of two rows of bin counts, shares floored."""
    c, r = (np.maximum(n / n.sum(), spec.SHARE_FLOOR) for n in (current, reference))
    return float(((c - r) * np.log(c / r)).sum())


def history_drift(counts: DataFrame, threshold: float = spec.PSI_THRESHOLD, bins: int = spec.PSI_BINS, cells: int = CELLS) -> DataFrame:
    """batch_id, column_name, psi, ks, drifted for each batch with rows before it, from `value_counts`."""
    spark, result = counts.sparkSession, "batch_id long, column_name string, psi double, ks double, drifted boolean"
    counts = counts.checkpoint(eager=True)
    batches = sorted(r[0] for r in collect_small(counts.select("batch_id").distinct(), MAX_BATCHES, "batches"))
    if len(batches) < 2:
        return spark.createDataFrame([], result)
    bucketed = _bucketed(counts, max(1, cells // len(batches))).checkpoint(eager=True)
    offsets = _offsets(bucketed, batches).checkpoint(eager=True)
    buckets = bucketed.groupBy(*KEYS).cogroup(offsets.groupBy(*KEYS))

    types = "column_name string, batch_id long, i int, t double, gap double, low double, high double"
    hits = buckets.applyInPandas(_order_statistics(bins), types).groupBy("column_name", "batch_id", "i").agg(
        F.max("t").alias("t"), F.max("gap").alias("gap"), *[F.max(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in ("low", "high")]
    ).toPandas()
    groups = {key: g for key, g in hits.groupby(["column_name", "batch_id"])}
    inner = {key: edges[1:-1] for key, g in groups.items() if len(edges := _edges(g)) >= 3}

    summed = buckets.applyInPandas(_counts_below(inner), "column_name string, batch_id long, k int, n_cur long, n_ref long")
    below = summed.groupBy("column_name", "batch_id", "k").agg(F.sum("n_cur").alias("n_cur"), F.sum("n_ref").alias("n_ref")).toPandas()
    under = {key: g.set_index("k") for key, g in below.groupby(["column_name", "batch_id"])}
    totals = offsets.groupBy("column_name", "batch_id").agg(F.max("total").alias("n")).toPandas()
    totals = totals.sort_values("batch_id")
    totals["before"] = totals.groupby("column_name")["n"].cumsum() - totals["n"]
    rows = []
    for r in totals.itertuples():
        key = (r.column_name, r.batch_id)
        if key not in groups:
            continue
        psi = 0.0
        if key in inner:
            cuts = under[key].reindex(range(len(inner[key])), fill_value=0) if key in under else pd.DataFrame(0, range(len(inner[key])), ["n_cur", "n_ref"])
            psi = psi_of_counts(np.diff(cuts["n_cur"], prepend=0, append=r.n), np.diff(cuts["n_ref"], prepend=0, append=r.before))
        rows.append((int(r.batch_id), r.column_name, psi, float(groups[key]["gap"].max()), psi >= threshold))
    return spark.createDataFrame(rows, result)


# ------------------------------------------------------------- approximation

SKETCH_SIZE = 8192  # ranks within 0.05% of the rows


def batch_sketches(clean: DataFrame, columns: list[str], size: int = SKETCH_SIZE) -> DataFrame:
    """batch_id and a quantile sketch of each column. Sketches of any rows can be merged, so a history needs only these."""
    return clean.groupBy("batch_id").agg(*[F.kll_sketch_agg_double(c, F.lit(size)).alias(c) for c in columns])


def approximate_psi(sketches: DataFrame, columns: list[str], batch: int | None = None, bins: int = spec.PSI_BINS) -> DataFrame:
    """column_name, psi of `batch` (default: the newest) against all batches before it, from `batch_sketches` alone."""
    spark, result = sketches.sparkSession, "column_name string, psi double"
    sketches = sketches.checkpoint(eager=True)
    b = sketches.agg(F.max("batch_id")).first()[0] if batch is None else batch
    merged = lambda side: side.agg(*[F.kll_merge_agg_double(c).alias(c) for c in columns]).select(F.struct("*").alias("s"))
    sides = {"cur": sketches.where(F.col("batch_id") == F.lit(b)), "ref": sketches.where(F.col("batch_id") < F.lit(b))}
    if b is None or any(side.isEmpty() for side in sides.values()):
        return spark.createDataFrame([(c, None) for c in columns] if b is not None else [], result)
    both = merged(sides["cur"]).withColumnRenamed("s", "cur").crossJoin(merged(sides["ref"]).withColumnRenamed("s", "ref")).checkpoint(eager=True)
    probs = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    quantiles = both.select(*[F.kll_sketch_get_quantile_double(f"ref.{c}", probs).alias(c) for c in columns]).first()
    inner = {c: np.unique(quantiles[c])[1:-1] for c in columns}
    ranks = {}
    if usable := [c for c in columns if len(inner[c])]:
        # A rank counts its own value too; a bin begins with its lower edge.
        cuts = {c: F.array(*[F.lit(float(e)) for e in np.nextafter(inner[c], -np.inf)]) for c in usable}
        ranks = both.select(*[F.kll_sketch_get_rank_double(f"{side}.{c}", cuts[c]).alias(f"{side}_{c}") for side in sides for c in usable]).first()
    share = lambda side, c: np.diff(ranks[f"{side}_{c}"], prepend=0, append=1)
    return spark.createDataFrame([(c, psi_of_counts(share("cur", c), share("ref", c)) if len(inner[c]) else 0.0) for c in columns], result)
