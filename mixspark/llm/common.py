"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixspark.session import scratch_path

# A word is a run of anything but the ASCII white space that bytes.split() splits on.
SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared working folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of repeating the work, and row numbers given before stay put.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def in_written_order(df: DataFrame) -> DataFrame:
    """Rows of Parquet files that Spark wrote, in the order in which it wrote them; a plain read takes large files first."""
    file = F.col("_metadata.file_name")
    place = F.struct(F.regexp_extract(file, r"^part-(\d+)", 1).cast("long"), file, F.col("_metadata.row_index"))
    name = unused_name(df, "place")
    return df.select("*", place.alias(name)).repartitionByRange(name).sortWithinPartitions(name).drop(name)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold 0..folds-1 of a document: crc32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def text_key(text: Column) -> Column:
    """With the id, tells the rows of a table with repeated ids apart."""
    return F.xxhash64(text)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of `docs` whose (doc_id, text) is not among the (doc_id, text_key) rows of `dropped`.

    Null ids and texts compare as equal. Only the small side is hashed, so the
    texts are shuffled once and never sorted.
    """
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key")).hint("shuffle_hash")
    match = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & text_key(docs["text"]).eqNullSafe(gone["_gone_key"])
    return docs.join(gone, match, "left_anti")


def kept_rows(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Rows of `docs` that `marked` (doc_id, text_key, kept: one row per row of `docs`) keeps."""
    keys = stored(marked.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "copies")
    left = without(docs, keys.where(~F.col("kept")))
    repeated = keys.where("kept and n > 1")
    if repeated.isEmpty():
        return left
    # Rows repeated with the same id and text: nothing tells them apart, so any one of them stays.
    again = repeated.select(F.col("doc_id").alias("again_id"), F.col("text_key").alias("again_key"))
    key = left["doc_id"].eqNullSafe(again["again_id"]) & text_key(left["text"]).eqNullSafe(again["again_key"])
    return without(left, repeated).unionByName(left.join(again, key, "left_semi").dropDuplicates(["doc_id", "text"]))
