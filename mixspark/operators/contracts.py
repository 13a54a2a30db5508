"""Data contracts: schema conformance, field rules and request checks.

Each check is a column expression evaluated row by row inside whole-stage
codegen; failures are gathered into an array of structs per row so that one
scan reports every broken rule of every row, with no early stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixspark import spec
from mixspark.functions.columns import all_finite, is_finite, is_pair_matrix

NOT_NULL_COLUMNS = ["study_id", "batch_id", "protocol", "family"] + spec.FEATURES + [spec.TARGET]
FLOAT_COLUMNS = spec.FEATURES + [spec.TARGET]
SUM_COLUMN = "x1+x2+x3"

_FAILURE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _failure(failed: Column, column_name: str, check: str, value: Column) -> Column:
    return F.when(failed, F.struct(F.lit(column_name).alias("column_name"), F.lit(check).alias("check"), value.cast("string").alias("value")))


def field_failures(df: DataFrame, sum_tolerance: float | None = spec.SUM_TOLERANCE) -> Column:
    """Array of (column_name, check, value) for every field rule a row breaks.

    Rules: not_null; range (batch_id >= 0, fractions in [0, 1]); allowed
    categories, compared exactly; finite doubles; and, when `sum_tolerance`
    is given, the fractions summing to one. A null value fails only not_null.
    """
    cols = set(df.columns)
    items: list[Column] = []
    for c in NOT_NULL_COLUMNS:
        if c in cols:
            items.append(_failure(F.col(c).isNull(), c, "not_null", F.lit(None)))
    items.append(_failure(F.col("batch_id") < 0, "batch_id", "range", F.col("batch_id")))
    for c in spec.FRACTIONS:
        items.append(_failure(~F.col(c).between(0.0, 1.0), c, "range", F.col(c)))
    items.append(_failure(~F.col("protocol").isin(*spec.PROTOCOLS), "protocol", "allowed", F.col("protocol")))
    items.append(_failure(~F.col("family").isin(*spec.FAMILIES), "family", "allowed", F.col("family")))
    for c in FLOAT_COLUMNS:
        items.append(_failure(F.col(c).isNotNull() & ~is_finite(F.col(c)), c, "finite", F.col(c)))
    if sum_tolerance is not None:
        total = F.col("x1") + F.col("x2") + F.col("x3")
        off = ~(F.abs(total - F.lit(1.0)) <= F.lit(sum_tolerance))
        items.append(_failure(total.isNotNull() & off, SUM_COLUMN, "sum_to_one", total))
    # when() without otherwise() yields null for passing rules; drop them.
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_columns(trials: DataFrame) -> DataFrame:
    """Rows failing each (column, rule), repeated rows counted each time.

    One row per (column_name, check) that at least one row fails. A partial
    aggregate per task keeps the shuffle to a few rows per task.
    """
    failures = trials.select(F.explode(field_failures(trials, sum_tolerance=None)).alias("f"))
    return failures.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.check").alias("check")).agg(
        F.count(F.lit(1)).alias("n_failed")
    )


def check_composition_sum(trials: DataFrame, tolerance: float = spec.SUM_TOLERANCE) -> DataFrame:
    """Trials whose three non-null fractions do not sum to one within `tolerance`."""
    total = F.col("x1") + F.col("x2") + F.col("x3")
    off = (
        trials.where(F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("x3").isNotNull())
        .select("trial_id", total.alias("total"))
        .where(~(F.abs(F.col("total") - F.lit(1.0)) <= F.lit(tolerance)))
    )
    return off.dropDuplicates(["trial_id"])


def validate_experiments(trials: DataFrame, tolerance: float = spec.SUM_TOLERANCE) -> DataFrame:
    """Every failed check of every distinct trial: (trial_id, column_name, check, value)."""
    distinct_rows = trials.dropDuplicates(["trial_id"])
    return distinct_rows.select("trial_id", F.explode(field_failures(distinct_rows, tolerance)).alias("f")).select(
        "trial_id", "f.column_name", "f.check", "f.value"
    )


def failure_summary(failures: DataFrame) -> DataFrame:
    """Number of failures per check, for a validation report."""
    return failures.groupBy("check").agg(F.count(F.lit(1)).alias("n_failed"))


def conform_schema(raw: DataFrame) -> DataFrame:
    """Schema problems of a raw trial file: missing, extra and uncoercible columns.

    Plan-time comparison of the file's schema with the declared one; only the
    coercion count scans data, one pass for all columns together.
    """
    spark = raw.sparkSession
    present = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    declared = dict(spec.DECLARED_COLUMNS)
    problems: list[tuple[str, str, int | None]] = []
    for name in declared:
        if name not in present:
            problems.append((name, "missing", None))
    for name in present:
        if name not in declared and name not in spec.ALLOWED_EXTRA_COLUMNS:
            problems.append((name, "extra", None))
    to_check = [n for n, t in declared.items() if n in present and present[n] != t]
    schema = "column_name string, kind string, n_bad bigint"
    static = spark.createDataFrame(problems, schema)
    if not to_check:
        return static
    counts = raw.agg(
        *[
            F.sum((F.col(n).isNotNull() & F.col(n).try_cast(declared[n]).isNull()).cast("long")).alias(n)
            for n in to_check
        ]
    )
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit("coercion").alias("kind"), F.col(n).alias("n_bad")) for n in to_check]))
    ).where(F.col("n_bad") > 0)
    return static.unionByName(stacked)


def check_batch_keys(trials: DataFrame) -> DataFrame:
    """Studies whose trials fall in more than one batch (all batch values, negatives included)."""
    keyed = trials.where(F.col("study_id").isNotNull() & F.col("batch_id").isNotNull())
    per_study = keyed.groupBy("study_id").agg(
        F.sort_array(F.collect_set("batch_id")).alias("batch_ids"),
        F.count_distinct("trial_id").alias("n_rows"),
    )
    return per_study.where(F.size("batch_ids") >= 2)


def check_study_descriptors(clean: DataFrame) -> DataFrame:
    """Studies whose descriptors are not constant across their trials.

    min < max per column replaces a distinct count, so the aggregate stays
    partial (map-side) even for a study holding a large share of the rows.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in spec.DESCRIPTORS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    per_study = clean.groupBy("study_id").agg(*aggs)
    varying = F.filter(
        F.array(*[F.when(F.col(f"min_{c}") < F.col(f"max_{c}"), F.lit(c)) for c in spec.DESCRIPTORS]),
        lambda x: x.isNotNull(),
    )
    return per_study.select("study_id", varying.alias("columns"), "n_rows").where(F.size("columns") > 0)


def check_split_leakage(processed: DataFrame) -> DataFrame:
    """Studies found in more than one split of a processed table."""
    per_study = processed.where(F.col("split").isNotNull()).groupBy("study_id").agg(
        F.sort_array(F.collect_set("split")).alias("splits")
    )
    return per_study.where(F.size("splits") > 1)


def formulation_reasons(composition: Column, descriptors: Column, tolerance: float = spec.REQUEST_SUM_TOLERANCE) -> Column:
    """Array of every reason a formulation request is malformed (empty when valid)."""
    comp_ok_values = F.forall(composition, lambda x: is_finite(x) & (x >= 0))
    comp_total = F.aggregate(composition, F.lit(0.0), lambda acc, x: acc + x)
    comp_finite = all_finite(composition)
    desc_shape = is_pair_matrix(descriptors)
    desc_values = F.forall(descriptors, lambda inner: F.when(inner.isNull(), F.lit(True)).otherwise(all_finite(inner)))
    reasons = [
        F.when(composition.isNull(), F.lit("composition_null")),
        F.when(composition.isNotNull() & (F.size(composition) != 3), F.lit("composition_size")),
        F.when(composition.isNotNull() & ~comp_ok_values, F.lit("composition_value")),
        F.when(
            composition.isNotNull() & (F.size(composition) == 3) & comp_finite & ~(F.abs(comp_total - F.lit(1.0)) <= F.lit(tolerance)),
            F.lit("composition_sum"),
        ),
        F.when(descriptors.isNull(), F.lit("descriptors_null")),
        F.when(descriptors.isNotNull() & ~desc_shape, F.lit("descriptors_shape")),
        F.when(descriptors.isNotNull() & ~desc_values, F.lit("descriptors_value")),
    ]
    return F.filter(F.array(*reasons), lambda x: x.isNotNull())


def validate_formulations(requests: DataFrame) -> DataFrame:
    """One row per (request_id, reason) of each malformed distinct request."""
    distinct_requests = requests.dropDuplicates(["request_id"])
    return distinct_requests.select(
        "request_id", F.explode(formulation_reasons(F.col("composition"), F.col("descriptors"))).alias("reason")
    )


def validate_region_requests(requests: DataFrame) -> DataFrame:
    """Region requests with defaults applied, a validity flag and sorted failing options."""
    n = F.coalesce(F.col("n_samples"), F.lit(spec.DEFAULT_N_SAMPLES)).cast("int")
    f = F.coalesce(F.col("top_fraction"), F.lit(spec.DEFAULT_TOP_FRACTION))
    objective = F.coalesce(F.col("objective"), F.lit(spec.DEFAULT_OBJECTIVE))
    seed = F.coalesce(F.col("seed"), F.lit(spec.DEFAULT_SEED).cast("long"))
    desc_ok = is_pair_matrix(F.col("descriptors")) & F.forall(F.col("descriptors"), lambda inner: all_finite(inner))
    with_defaults = requests.select(
        "request_id", "study_id", "descriptors",
        n.alias("n_samples"), f.alias("top_fraction"), objective.alias("objective"), seed.alias("seed"),
    )
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(~F.coalesce(desc_ok, F.lit(False)), F.lit("descriptors")),
                F.when(~F.col("n_samples").between(spec.MIN_SAMPLES, spec.MAX_SAMPLES), F.lit("n_samples")),
                F.when(
                    ~((F.col("top_fraction") > 0) & (F.col("top_fraction") <= spec.MAX_TOP_FRACTION) & is_finite(F.col("top_fraction"))),
                    F.lit("top_fraction"),
                ),
                F.when(~F.col("objective").isin(*spec.OBJECTIVES), F.lit("objective")),
                F.when(~(F.col("seed") >= 0), F.lit("seed")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return with_defaults.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
