"""The single best blend of each request, found by a lattice that closes in on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators.design import fan_out_partitions, flatten_descriptors, lattice_points
from mixspark.operators.scorers import Scorer, with_score

COARSE_DEGREE = 24  # 325 blends over the whole simplex
ROUNDS = 4
SHRINK = 4.0  # each round looks at a grid so many times finer


def _around(starts: DataFrame, step: float) -> DataFrame:
    """A 5 x 5 grid of blends about each start; points outside are moved to the edge of the simplex."""
    offsets = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    grid = starts.withColumn("_i", offsets).withColumn("_j", offsets)
    moved = [F.col("x1") + F.col("_i") * step, F.col("x2") + F.col("_j") * step, F.col("x3") - (F.col("_i") + F.col("_j")) * step]
    inside = grid.withColumns({f"_x{i}": F.greatest(x, F.lit(0.0)) for i, x in enumerate(moved, 1)})
    total = F.col("_x1") + F.col("_x2") + F.col("_x3")
    return inside.withColumns({f"x{i}": F.col(f"_x{i}") / total for i in (1, 2, 3)}).drop("_i", "_j", "_x1", "_x2", "_x3")


def best_blends(requests: DataFrame, scorer: Scorer, key: str = "request_id") -> DataFrame:
    """key, objective, x1..x3, score: the best composition of the whole simplex for each request.

    `requests` has key, descriptors and objective (maximize or minimize), all valid. A
    coarse lattice gives one start in each quarter of the simplex, so that a surface
    with several peaks is searched at each; grids around the starts then shrink in
    step. A request's blends stay in its partition from the first lattice to the last grid.
    """
    flat = requests.select(key, "objective", *flatten_descriptors(F.col("descriptors")))
    # Few requests make very many blends: without a number of partitions, Spark would merge them into one task.
    n_points = (COARSE_DEGREE + 1) * (COARSE_DEGREE + 2) // 2
    tasks = fan_out_partitions(flat.select(F.lit(n_points).alias("n")), "n")
    points = lattice_points(flat.repartition(tasks, key), COARSE_DEGREE, spread=False).drop("point_id")
    quarter = F.when(F.col("x1") > 0.5, 1).when(F.col("x2") > 0.5, 2).when(F.col("x3") > 0.5, 3).otherwise(0)
    points, step = points.withColumn("_start", quarter), 1.0 / COARSE_DEGREE
    same = [key, "objective", *spec.DESCRIPTORS]
    worth = F.when(F.col("objective") == "maximize", F.col("score")).otherwise(-F.col("score"))

    def best(points: DataFrame, groups: list[str]) -> DataFrame:
        # The blend itself breaks ties, so that a run can be repeated.
        top = F.max(F.struct(worth.alias("worth"), *spec.FRACTIONS, "score")).alias("_top")
        return points.groupBy(*groups).agg(top).select(*groups, *[f"_top.{c}" for c in (*spec.FRACTIONS, "score")])

    for _ in range(ROUNDS):
        starts = best(with_score(points, scorer, "score"), [*same, "_start"])
        step /= SHRINK
        points = _around(starts.drop("score"), step * 2)
    return best(with_score(points, scorer, "score"), same).select(key, "objective", *spec.FRACTIONS, "score")
