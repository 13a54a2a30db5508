"""Inputs shared by the jobs: tables of a folder and the clean trial table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixspark.operators.ingest import clean_trials
from mixspark.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trials of a folder, cleaned in the same plan (dedupe, protocol fill, field rules)."""
    return clean_trials(table(spark, tables_dir, "trials"), table(spark, tables_dir, "batch_log"))
