"""Token counts of documents in flat token files.

A token file is one long run of ids, with an end-of-document id after each
document and no index. Files are cut into blocks; each block finds its end ids
in one vectorised comparison, and a prefix scan over the blocks of a file gives
every document its start, in whichever block that lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the token files of a folder: file, number, start, n_tokens, ended.

    Ids are little-endian unsigned integers of `width` bytes. `number` counts the
    documents of a file from 0, `start` the ids before one, and `n_tokens` its own
    without the end id. Ids after the last end id are a document that has not
    `ended`. An empty file has no document. A file is read by one task, so it
    should be of a size that fits there, as token writers make them.
    """
    kind = np.dtype(f"<u{width}")
    size = block_tokens * width

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch holds blocks of several files when Spark reads small files together.
            for file, block, content in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), kind)
                at = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([len(ids)]), pa.array([at])],
                    ["file", "block", "length", "ends"],
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))
    blocks = files.select(F.col("path").alias("file"), "content", F.explode(starts).alias("block"))
    blocks = blocks.select("file", "block", F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("content"))
    found = blocks.mapInArrow(ends, "file string, block long, length long, ends array<long>")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    n = F.size("ends")
    scanned = found.select(
        "file", "ends",
        F.coalesce(F.sum(n).over(before), F.lit(0)).alias("first"),
        F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.max("block").over(after), F.lit(-1)).alias("later"),
        (F.col("block") * block_tokens + F.col("length")).alias("stop"),
    )
    # The last block of a file also closes what no end id has closed.
    closed = F.transform("ends", lambda e: F.struct(e.alias("stop"), F.lit(True).alias("ended")))
    rest = F.when(
        (F.col("later") < 0) & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("stop")),
        F.array(F.struct(F.col("stop"), F.lit(False).alias("ended"))),
    ).otherwise(F.array().cast("array<struct<stop:bigint,ended:boolean>>"))
    docs = scanned.select("file", "first", "open", "ends", F.posexplode(F.concat(closed, rest)).alias("i", "doc"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return docs.select(
        "file", (F.col("first") + F.col("i")).alias("number"), start.alias("start"),
        (F.col("doc.stop") - start).alias("n_tokens"), F.col("doc.ended").alias("ended"),
    )
