"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with the same shingle set form a class, and one of them stands for it.
2. A MinHash LSH forest finds candidates. Each tree orders signatures by a
   sequence of minima; documents meet where they share a prefix. Prefixes start
   at full depth and are shortened until pairs at the threshold meet in some
   tree with the target probability.
3. Documents that meet directly or through others form a group of candidates,
   and every pair of a group is verified exactly. Large groups are cut into
   blocks, and each pair of blocks is verified by matrix products over the
   shingles that occur twice. Only counts and one link per document leave a
   task, never the pairs.
4. Verified links join documents into groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import kept_rows, stored, text_key
from mixspark.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
TREES = 24
MAX_DEPTH = 12
RECALL = 0.999
BLOCK = 1_500  # documents verified against each other at once
COLUMNS = 2_048  # shingles multiplied at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL, deepest: int = MAX_DEPTH) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with probability `recall`."""
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class WordHashes(dict):
    """64-bit hash by word, filled as words turn up; forgets all when it gets large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one shingle, a text without words has none."""
    words = (text or "").encode("utf-8", "replace").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    size = min(size, len(h))
    out = h[: len(h) - size + 1].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + h[i : len(h) - size + 1 + i]
    return np.unique(out ^ (out >> np.uint64(32)))


def _signatures(depth: int, trees: int):
    rng = np.random.default_rng(7)
    times = (rng.integers(0, 2**31, trees * depth, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    plus = rng.integers(0, 2**32, trees * depth, np.uint32)[:, None]
    fold = rng.integers(0, 2**63, depth, np.uint64) * np.uint64(2) + np.uint64(1)
    tree = np.arange(trees, dtype=np.uint64) * _MIX

    def keys(found: np.ndarray) -> np.ndarray:
        """The node in each tree at which this set of shingles hangs."""
        low = np.full(trees * depth, 2**32 - 1, np.uint32)
        short = ((found * _MIX) >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 4096):
            low = np.minimum(low, (short[None, i : i + 4096] * times + plus).min(1))
        node = (low.reshape(trees, depth).astype(np.uint64) * fold).sum(1) + tree
        return ((node ^ (node >> np.uint64(31))) * _MIX).view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t, hashes) for t in batch.column("text").to_pylist()]
            nodes = [keys(s) if len(s) else None for s in sets]
            same = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(same, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "same", "nodes"],
            )

    return sign


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Boolean matrix of the pairs of different rows that are similar enough."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = count[column] > 1
    owner, column = owner[keep], (np.cumsum(count > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[owner[i:j], column[i:j] - first] = 1
        common += has @ has.T
    size = np.array([len(s) for s in sets], np.float64)
    found = common / (size[:, None] + size[None, :] - common) >= similarity
    np.fill_diagonal(found, False)
    return found


def roots(found: np.ndarray) -> np.ndarray:
    """The first row of each row's connected component."""
    root = np.arange(len(found))
    while True:
        low = np.where(found, root[None, :], len(found)).min(1, initial=len(found))
        new = np.minimum(root, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _verify(similarity: float):
    def verify(group: pd.DataFrame) -> pd.DataFrame:
        hashes, out = WordHashes(), []
        for _, rows in group.groupby("root", sort=False):
            rows = rows.drop_duplicates("rep").sort_values("rep")  # a repeated row is here as often as it occurs
            rep, n, block = rows["rep"].to_numpy(), rows["n"].to_numpy(), rows["block"].to_numpy()
            found = linked([shingles(t, hashes) for t in rows["text"]], similarity)
            if rows["i"].iloc[0] != rows["j"].iloc[0]:
                found &= block[:, None] != block[None, :]  # pairs within a block are another group's
            out.append(pd.DataFrame({"rep": rep, "to": rep[roots(found)], "links": found @ n}))
        return pd.concat(out)

    return verify


def find_near_copies(docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, group_id, n_links, kept, text_key.

    group_id is the smallest doc_id of the group that links of at least
    `similarity` connect, n_links the number of other rows that this row is
    linked to, copies included. One row of each group is kept, the one with the
    smallest doc_id. A text without words is similar to nothing. Null ids come
    last; a group of rows without ids has a null group_id.
    """
    sign = _signatures(prefix_depth(similarity, trees, recall), trees)
    signed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    signed = signed.mapInArrow(sign, "doc_id long, text_key long, same binary, nodes array<long>")
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")
    # A text without words is a class of its own.
    signed = signed.withColumn("same", F.coalesce("same", F.encode(F.col("row").cast("string"), "utf-8")))

    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = stored(signed.groupBy("same").agg(F.min(first).alias("first"), F.count("*").alias("n")), "classes")
    rep = F.col("first.row").alias("rep")
    leads = signed.join(classes, "same").where("row = first.row").select(rep, "doc_id", "text_key", "n", "nodes")
    leads = stored(leads, "class-leads")

    hung = leads.select("rep", F.explode("nodes").alias("node"))
    shared = stored(hung.groupBy("node").agg(F.min("rep").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "nodes")
    groups = stored(connected_components(hung.join(shared, "node").select(F.col("rep").alias("a"), "b")), "candidates")

    links = stored(_links(docs, leads, groups, similarity), "links")
    joined = connected_components(links.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    ends = leads.select("rep", "doc_id", "n").join(joined.withColumnRenamed("node", "rep"), "rep", "left").join(counts, "rep", "left")
    ends = ends.withColumn("root", F.coalesce("root", "rep"))
    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("rep").alias("row"))
    tops = ends.groupBy("root").agg(F.min(lead).alias("lead"))
    ends = stored(ends.join(tops, "root").select("rep", "lead", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "groups")
    named = stored(classes.select("same", rep).join(ends, "rep").drop("rep"), "named-classes")
    return signed.join(named, "same").select(
        "doc_id", F.col("lead.doc_id").alias("group_id"), "n_links", (F.col("row") == F.col("lead.row")).alias("kept"), "text_key"
    )


def _links(docs: DataFrame, leads: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """rep, to, links: for each candidate and block, a linked row (or itself) and the number of rows it is linked to."""
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    total = groups.count()
    wanted = leads.drop("nodes").join(groups.withColumnRenamed("node", "rep"), "rep").join(blocks, "root")
    wanted = stored(wanted.withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks"))), "wanted")
    key = wanted.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "rep", "n", "root", "blocks", "block")
    match = docs["doc_id"].eqNullSafe(key["_id"]) & text_key(docs["text"]).eqNullSafe(key["_key"])
    texts = docs.select("doc_id", "text").join(key.hint("shuffle_hash"), match)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    texts = texts.select("text", "rep", "n", "root", "blocks", "block", other.alias("other"))
    bins = max(1, total // BLOCK)  # small groups share a task's batch
    work = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root"))
    texts = texts.select(
        "text", "rep", "n", "root", "block", (F.col("blocks") > 1).alias("large"), work.alias("work"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )
    return texts.groupBy("large", "work", "i", "j").applyInPandas(_verify(similarity), "rep long, to long, links long")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of near copies, all columns as they were."""
    return kept_rows(docs, find_near_copies(docs))
