"""Behavioural audit of any scorer over a table of trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark import spec
from mixspark.operators.network import PERMUTED_COLUMNS
from mixspark.operators.scorers import Scorer, with_score


def audit_scorer(
    trials: DataFrame, scorer: Scorer, nudge: float = 1e-6, max_gap: float = 1e-5, max_nudge: float = 1e-2,
    low: float = -20.0, high: float = 30.0, min_gain: float = 0.5,
) -> DataFrame:
    """One row: perm_gap, nudge_max, out_of_range, direction_gain, passed.

    Each trial is scored in its six component orders, with a tiny shift between the
    first two fractions, and as the pure first component with its first descriptor at 1
    and at 0. The variants of a trial lie side by side, so they are combined where they are.
    """
    features = [F.col(c) for c in spec.FEATURES]
    nudged = [features[0] + nudge, features[1] - nudge, *features[2:]]
    pure = lambda d: [F.lit(1.0), F.lit(0.0), F.lit(0.0), F.lit(d), *features[4:]]
    cases = [[features[i] for i in order] for order in PERMUTED_COLUMNS] + [nudged, pure(1.0), pure(0.0)]
    variants = F.array(*[F.struct(F.lit(k).alias("case"), *[c.alias(n) for c, n in zip(case, spec.FEATURES)]) for k, case in enumerate(cases)])
    scored = with_score(trials.select("trial_id", F.inline(variants)), scorer)
    of = lambda low_case, high_case=None: F.when(F.col("case").between(low_case, high_case or low_case), F.col("prediction"))
    each = scored.groupBy("trial_id").agg(
        F.max(of(0)).alias("base"), F.max(of(0, 5)).alias("most"), F.min(of(0, 5)).alias("least"),
        F.max(of(6)).alias("nudged"), F.max(of(7)).alias("one"), F.max(of(8)).alias("zero"),
    )
    total = each.agg(
        F.max(F.greatest(F.col("most") - F.col("base"), F.col("base") - F.col("least"))).alias("perm_gap"),
        F.max(F.abs(F.col("nudged") - F.col("base"))).alias("nudge_max"),
        F.count_if(~((F.col("base") > low) & (F.col("base") < high))).alias("out_of_range"),
        F.avg(F.col("one") - F.col("zero")).alias("direction_gain"),
    )
    passed = (F.col("perm_gap") <= max_gap) & (F.col("nudge_max") < max_nudge) & (F.col("out_of_range") == 0) & (F.col("direction_gain") > min_gain)
    return total.withColumn("passed", F.coalesce(passed, F.lit(False)))
