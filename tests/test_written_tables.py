"""What jobs write beside their result, declared types after a round trip, and rules at their limits."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from mixspark.plans import model_jobs, trial_jobs
from mixspark.plans.common import clean, table
from mixspark.session import checkpoint_root, scratch_path
from mixspark.streaming.sinks import append_new


def test_missing_column_fails_by_name(spark, small_dir):
    folder = scratch_path(spark, "test-missing")
    table(spark, small_dir, "trials").drop("trial_id").write.parquet(f"{folder}/trials.parquet")
    with pytest.raises(ValueError, match="trial_id"):
        table(spark, folder, "trials")


def test_batch_id_keeps_its_type(spark, small_dir):
    written = trial_jobs.ingest_trials(spark, small_dir)
    assert dict(written.dtypes) == dict(clean(spark, small_dir).dtypes)


def test_validation_writes_a_summary(spark, small_dir):
    out = scratch_path(spark, "test-validation")
    failures = trial_jobs.validate_experiments(spark, small_dir, out)
    expected = {r["check"]: r["count"] for r in failures.groupBy("check").count().collect()}
    assert expected and {r["check"]: r["n_failed"] for r in spark.read.parquet(f"{out}/summary").collect()} == expected


def test_splits_write_the_processed_trials(spark, small_dir):
    out = scratch_path(spark, "test-splits")
    assigned = {r["study_id"]: r["split"] for r in trial_jobs.assign_splits(spark, small_dir, out_dir=out).collect()}
    rows = spark.read.parquet(f"{out}/processed").select("trial_id", "study_id", "split").collect()
    assert len(rows) == clean(spark, small_dir).count()
    assert all(assigned[r["study_id"]] == r["split"] for r in rows)


def test_every_row_is_scored_once(spark, small_dir):
    plan = model_jobs.predict_mlp(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_replay_without_marker_files_adds_nothing(spark):
    target = f"{scratch_path(spark, 'test-replay')}/rows"
    rows = spark.range(20).withColumn("part", F.col("id") % 3)
    assert append_new(rows, target, "id", "part") == 20
    for marker in glob.glob(os.path.join(target.removeprefix("file:"), "*_SUCCESS*")):
        os.remove(marker)  # written by this test
    assert append_new(rows, target, "id", "part") == 0


def test_an_append_keeps_no_second_copy_of_its_rows(spark):
    target, kept = scratch_path(spark, "once"), lambda: set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/rdd-*"))
    before = kept()
    rows = spark.range(20).selectExpr("id", "id % 3 part")
    assert append_new(rows.where("id < 12"), target, "id", "part") == 12
    # Rows of a new partition, of known ones, and repeated ones.
    more = rows.unionByName(rows).unionByName(spark.createDataFrame([(50, 9), (51, None)], "id long, part long"))
    assert append_new(more, target, "id", "part") == 10
    assert append_new(more, target, "id", "part") == 0
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [*range(20), 50, 51]
    assert kept() == before
