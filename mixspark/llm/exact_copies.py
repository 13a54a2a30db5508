"""Exact duplicates by a tree merge of digest runs.

Every input partition is a run of text digests. Rounds merge runs in groups of
32: a merged run holds each digest once, with the smallest document id seen and
the number of rows. After the last round one run holds every group of copies.
The winners then go back down the same tree. Each join on the way matches a
digest with at most 32 runs (or the rows of one partition), so a text with any
number of copies never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import SPACE, kept_rows, stored, text_key

RUN_BITS = 5  # 2**5 runs merge into one per round


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Texts are equal when they are identical after each run of white space
    becomes one space; a null text counts as empty. The row with the smallest
    doc_id stays; null ids come last, and of repeated rows exactly one stays.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    leaves = stored(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), text_key(F.col("text")).alias("text_key"))
        .withColumn("row", F.monotonically_increasing_id())
        .sortWithinPartitions("digest", "row"),
        "digests",
    ).withColumn("run", F.shiftright("row", 33))

    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    merged = [leaves.groupBy("digest", "run").agg(F.min(first).alias("first"), F.count("*").alias("n"))]
    runs = (leaves.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        up = F.shiftright("run", RUN_BITS).alias("run")
        merged.append(merged[-1].groupBy("digest", up).agg(F.min("first").alias("first"), F.sum("n").alias("n")))
        runs = -(-runs >> RUN_BITS)

    winners = merged.pop()
    while merged:
        below = merged.pop().select("digest", "run", F.shiftright("run", RUN_BITS).alias("up"))
        winners = below.join(winners.withColumnRenamed("run", "up"), ["digest", "up"]).drop("up")
    return leaves.join(winners, ["digest", "run"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts, all columns as they were."""
    return kept_rows(docs, mark_copies(docs))
