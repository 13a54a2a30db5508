"""Interleaving sources at target weights by Pfair scheduling.

Each source is cut into blocks of text. While a source with share k has blocks
left, it earns k blocks per frame of the mix. Block i of a source may come no
earlier than the slot at which the source has earned i whole blocks, and must be
placed by the slot at which it has earned i + 1. Placing the released block with
the earliest deadline in every slot meets all deadlines, so that at any point of
the mix each source is within one block of its target. A source that runs out
leaves its slots to the others, in proportion to their shares.

All sources have earned whole blocks at the end of each frame, so frames are
planned independently, from nothing but the number of blocks of each source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.functions.joins import collect_small
from mixspark.llm.common import stored, text_key

BLOCK_CHARS = 65_536
TEMPER = 0.7  # shares follow the source's size to this power, which favours small sources
MAX_SOURCES = 100_000  # a mix of more sources is refused
FRAME = 1_000  # blocks in a frame, at least: the resolution of the shares
PER_SOURCE = 50  # blocks in a frame for each source, at least, so that whole shares of small sources take little from the others


def frame_slots(shares: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int, int]]:
    """(slot, source, block) of one frame, for sources with `blocks` <= `shares` blocks left in it."""
    # Sources by the part of the frame after which they run out: those before it have given all their blocks, the others still earn.
    runs_out = np.argsort(blocks / shares, kind="stable")
    ends = (blocks / shares)[runs_out]
    given = np.append(0, np.cumsum(blocks[runs_out]))
    earning = shares.sum() - np.append(0, np.cumsum(shares[runs_out]))

    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    share = shares[source]

    def filled(earned: np.ndarray) -> np.ndarray:
        """Slots filled once each source has earned so many blocks, times its share: exact in integers."""
        out = np.searchsorted(ends, earned / share)
        return given[out] * share + earning[out] * earned

    release, deadline = filled(block) // share, -(-filled(block + 1) // share)
    order = np.lexsort((block, source, deadline, release))
    jobs = zip(*(a[order].tolist() for a in (release, deadline, source, block)))
    released: list[tuple[int, int, int]] = []
    plan, job = [], next(jobs, None)
    for slot in range(len(order)):
        while job and job[0] <= slot:
            heapq.heappush(released, job[1:])
            job = next(jobs, None)
        plan.append((slot, *heapq.heappop(released)[1:]))
    return plan


def tempered_shares(docs: DataFrame, temper: float = TEMPER, frame: int = FRAME) -> DataFrame:
    """source, share: whole numbers in proportion to the source's text to the power `temper`.

    They sum to about `frame`, or to PER_SOURCE for each source if that is more.
    """
    size = docs.groupBy("source").agg(F.pow(F.sum(F.length(F.coalesce("text", F.lit("")))) + 1.0, temper).alias("size"))
    total = size.agg(F.sum("size").alias("total"), F.greatest(F.lit(frame), PER_SOURCE * F.count("*")).alias("frame"))
    share = F.greatest(F.lit(1), F.round(F.col("size") / F.col("total") * F.col("frame"))).cast("long")
    return size.join(F.broadcast(total)).select("source", share.alias("share"))  # one row of totals


def mix(docs: DataFrame, shares: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place of each document (doc_id, source, text) in the mix: doc_id, source, share, block, slot, offset, text_key.

    Reading documents by (slot, offset) gives the mix. `shares` has a whole
    number >= 1 for each source, tempered_shares() by default; a source without
    one gets 1. Every row has a place: a null source is a source of its own and
    a null text has no length. The order within a source is a fixed shuffle.
    """
    source = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    rows = stored(
        docs.select(
            "doc_id", source.alias("key"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
            text_key(F.col("text")).alias("text_key"),
        ).withColumn("at", F.xxhash64("doc_id", "text_key")),
        "mix-rows",
    )
    # Running length of each source: inside buckets first, then over the totals of the buckets.
    buckets = F.lit(max(1, int(rows.count() ** 0.5)))
    in_bucket = Window.partitionBy("key", "bucket").orderBy("at", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("bucket", F.pmod("at", buckets))
    totals = stored(rows.groupBy("key", "bucket").agg(F.sum("chars").alias("chars")), "mix-totals")
    starts = totals.select("key", "bucket", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("bucket_start"))
    placed = (
        rows.withColumn("inner", F.coalesce(F.sum("chars").over(in_bucket), F.lit(0)))
        .join(starts, ["key", "bucket"])
        .withColumn("offset", F.col("bucket_start") + F.col("inner"))
        .withColumn("block", F.floor(F.col("offset") / block_chars))
    )

    given = shares if shares is not None else tempered_shares(docs)
    given = given.groupBy(source.alias("key")).agg(F.max("share").alias("share"))
    sizes = totals.groupBy("key").agg((F.floor(F.sum("chars") / block_chars) + 1).alias("blocks")).join(given, "key", "left")
    sizes = sizes.withColumn("share", F.greatest(F.coalesce("share", F.lit(1)), F.lit(1)).cast("long"))
    return placed.join(_plan(sizes), ["key", "block"]).select(
        "doc_id", F.when(~F.col("key.none"), F.col("key.name")).alias("source"), "share", "block", "slot", "offset", "text_key"
    )


def _plan(sizes: DataFrame) -> DataFrame:
    """key, block, share, slot for every block of `sizes` (key, blocks, share)."""
    sources = sorted(collect_small(sizes.select("key.none", "key.name", "blocks", "share"), MAX_SOURCES, "sources of a mix"))
    if not sources:
        return sizes.selectExpr("key", "share", "blocks as block", "blocks as slot")
    none, name, blocks, share = (np.array(c) for c in zip(*sources))
    frames = int((-(-blocks // share)).max())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for batch in batches for f in batch["id"]):
            placed = np.minimum(blocks, share * frame)
            left = np.minimum(blocks - placed, share)
            on = np.flatnonzero(left)
            slot, at, block = np.array(frame_slots(share[on], left[on]), dtype=np.int64).T
            who = on[at]
            yield pd.DataFrame({
                "none": none[who], "name": name[who], "share": share[who], "block": placed[who] + block, "slot": placed.sum() + slot
            })

    planned = sizes.sparkSession.range(frames).mapInPandas(place, "none boolean, name string, share long, block long, slot long")
    return planned.select(F.struct("none", "name").alias("key"), "share", "block", "slot")


def mixed(docs: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """All rows of `docs`, unchanged, in the order of the mix."""
    order = mix(docs, shares).groupBy("doc_id", "text_key").agg(F.min(F.struct("slot", "offset")).alias("place"))
    order = order.select(F.col("doc_id").alias("mix_id"), F.col("text_key").alias("mix_key"), "place").hint("shuffle_hash")
    match = docs["doc_id"].eqNullSafe(order["mix_id"]) & text_key(docs["text"]).eqNullSafe(order["mix_key"])
    return docs.join(order, match, "left").orderBy(order["place"]).select(*[docs[c] for c in docs.columns])
