"""Is drift more than chance? PSI of random batches with as many studies as the real one.

The trials of a study repeat its descriptors, so studies, not trials, are drawn. Each
study counts once per descriptor and bin; a random batch is then a sum of such counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.functions.joins import small_side
from mixspark.operators.drift import compare_batch
from mixspark.operators.splits import newest_batch

UNIT = ["study_id", "batch_id"]
UNITS_PER_PART = 5_000


def unit_counts(trials: DataFrame, edges: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, bin_id, n for each (study_id, batch_id), from the bins that `edges` has."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    # Many trials share a value: count those before looking up bins.
    values = trials.select(*UNIT, F.inline(cells)).where("value is not null and not isnan(value)").groupBy(*UNIT, "column_name", "value").count()
    inner = F.slice("edges", 2, F.col("n_edges") - 2)
    bins = values.join(small_side(edges.where("n_edges >= 3")), "column_name")
    bin_id = F.size(F.filter(inner, lambda e: e <= F.col("value")))
    return bins.groupBy(*UNIT, "column_name", bin_id.alias("bin_id")).agg(F.sum("count").alias("n"))


def draw_sizes(part_sizes: list[int], n: int, draws: int, seed: int) -> np.ndarray:
    """(draws, parts): how many units each draw takes from each part, as if drawn from all units at once."""
    rng = np.random.default_rng(seed)
    left, wanted, out = sum(part_sizes), np.full(draws, n), []
    for size in part_sizes:
        left -= size
        taken = rng.hypergeometric(size, left, wanted) if left else wanted
        out.append(taken)
        wanted = wanted - taken
    return np.stack(out, axis=1)


def _draws(cells: list[tuple[str, int]], sizes: np.ndarray, seed: int):
    """Sum the counts of the units that each draw takes from the parts of a task."""
    place = {cell: i for i, cell in enumerate(cells)}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        part = int(pdf["part"].iloc[0])
        pdf = pdf.sort_values(["study_id", "batch_id"], kind="stable")
        counts = np.zeros((len(pdf), len(cells)), np.int64)
        for row, held in enumerate(pdf["cells"]):
            for cell in held:
                if cell["bin_id"] is not None:
                    counts[row, place[cell["column_name"], cell["bin_id"]]] = cell["n"]
        rng = np.random.default_rng([seed, part])
        sums = [counts[rng.choice(len(counts), k, replace=False, shuffle=False)].sum(axis=0) for k in sizes[:, part]]
        return pd.DataFrame({"draw": np.arange(len(sums), dtype=np.int32), "counts": sums})

    return run


def drift_significance(
    trials: DataFrame, batch: int | None = None, draws: int = 1000, seed: int = 0, threshold: float = spec.PSI_THRESHOLD,
    columns: list[str] | None = None, units_per_part: int = UNITS_PER_PART,
) -> DataFrame:
    """column_name, n_studies, psi, false_alarm_share, p_value: chance of the alarm, and of so high a PSI, in a random batch.

    Each draw takes as many units (the trials of a study in a batch) as `batch` (default: the newest) has,
    at random from all up to that batch; the others are its reference. Bins are those of
    the real comparison. Units lie in parts of about `units_per_part`; how many a draw
    takes from each part is drawn first, so the parts are sampled on their own and every
    set of units is equally likely. Without earlier batches there are no rows.
    """
    columns = columns or spec.DESCRIPTORS
    spark = trials.sparkSession
    # Several steps read the trials: they are computed once.
    trials = trials.select(*UNIT, *columns).checkpoint(eager=True)
    batch = newest_batch(trials) if batch is None else batch
    known = trials.where(F.col("batch_id") <= F.lit(batch))
    stats = compare_batch(known, batch, columns)
    real = stats["psi"].join(stats["edges"].select("column_name", "edges", "n_edges"), "column_name").checkpoint(eager=True)

    every = known.select(*UNIT).distinct().checkpoint(eager=True)
    counts = unit_counts(known, real, columns).checkpoint(eager=True)
    cell = F.struct("column_name", "bin_id", "n")
    # A left join keeps studies whose descriptors have no bins: they can be drawn too.
    units = every.join(counts, UNIT, "left").groupBy(*UNIT).agg(F.collect_list(cell).alias("cells"))
    total, n = every.agg(F.count("*"), F.count_if(F.col("batch_id") == batch)).first()
    result = "column_name string, n_studies long, psi double, false_alarm_share double, p_value double"
    if n == total:
        return spark.createDataFrame([], result)
    parts = -(-total // units_per_part)
    units = units.withColumn("part", F.pmod(F.xxhash64(*UNIT), F.lit(parts))).checkpoint(eager=True)
    held = {r["part"]: r["count"] for r in units.groupBy("part").count().collect()}
    sizes = draw_sizes([held.get(p, 0) for p in range(parts)], n, draws, seed)

    bins = {r["column_name"]: r["n_edges"] - 1 for r in real.collect() if r["n_edges"] >= 3}
    cells = [(c, b) for c in sorted(bins) for b in range(bins[c])]
    names = spark.createDataFrame([(i, *cell) for i, cell in enumerate(cells)], "cell int, column_name string, bin_id int")
    drawn = units.groupBy("part").applyInPandas(_draws(cells, sizes, seed), "draw int, counts array<long>")
    current = drawn.select("draw", F.posexplode("counts").alias("cell", "n")).groupBy("draw", "cell").agg(F.sum("n").alias("n_cur"))
    whole = counts.groupBy("column_name", "bin_id").agg(F.sum("n").alias("n_all"))
    both = current.join(F.broadcast(names), "cell").join(F.broadcast(whole), ["column_name", "bin_id"], "left").fillna(0, ["n_all"])

    per_column = both.groupBy("draw", "column_name").agg(
        F.sum("n_cur").alias("t_cur"), F.sum("n_all").alias("t_all"), F.collect_list(F.struct("n_cur", "n_all")).alias("bins")
    )
    share = lambda n, t: F.greatest(F.try_divide(n, t), F.lit(spec.SHARE_FLOOR))
    term = lambda b: (share(b.n_cur, F.col("t_cur")) - share(b.n_all - b.n_cur, F.col("t_all") - F.col("t_cur"))) * F.log(
        share(b.n_cur, F.col("t_cur")) / share(b.n_all - b.n_cur, F.col("t_all") - F.col("t_cur"))
    )
    chance = per_column.select("column_name", F.aggregate("bins", F.lit(0.0), lambda s, b: s + term(b)).alias("psi_drawn"))
    # The real batch is one of the possible draws: sums in another order must not put it above itself.
    reached = F.col("psi_drawn") >= F.col("psi") - 1e-9
    shares = chance.join(F.broadcast(real.select("column_name", "psi")), "column_name").groupBy("column_name").agg(
        F.avg((F.col("psi_drawn") >= threshold).cast("int")).alias("false_alarm_share"), F.avg(reached.cast("int")).alias("p_value")
    )
    return real.join(shares, "column_name", "left").select(
        "column_name", F.lit(n).cast("long").alias("n_studies"), "psi",
        F.coalesce("false_alarm_share", F.lit(0.0)).alias("false_alarm_share"), F.coalesce("p_value", F.lit(1.0)).alias("p_value"),
    )
