"""Mixing, packing and token counts: schedule laws and round trips."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mixspark.llm import mixing, packing, token_files
from mixspark.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("shares,blocks", [([5, 3, 2], [5, 3, 2]), ([7, 1, 1, 1], [7, 1, 0, 1]), ([10, 10, 1], [4, 10, 1]), ([3], [2])])
def test_every_source_stays_within_one_block_of_its_target(shares, blocks):
    k, n = np.array(shares), np.array(blocks)
    plan = mixing.frame_slots(k, n)
    assert [slot for slot, _, _ in plan] == list(range(n.sum()))
    # The fluid mix, by fine steps: each source earns k blocks per frame until it runs out.
    time = np.linspace(0, 1, 20_001)
    earned = np.minimum(n[:, None], k[:, None] * time)
    placed = np.zeros(len(k))
    for slot, source, block in plan:
        assert placed[source] == block
        placed[source] += 1
        at = np.searchsorted(earned.sum(0), slot + 1 - 1e-9)
        assert (np.abs(placed - earned[:, min(at, 20_000)]) < 1 + 1e-2).all()


def test_one_large_source_among_many_small_ones_gets_its_weight(spark):
    sources = [(str(i), "x" * 20) for i in range(20_000)] + [("large", "x" * 5_000_000)]
    shares = {r["source"]: r["share"] for r in mixing.tempered_shares(spark.createDataFrame(sources, "source string, text string")).collect()}
    sizes = {name: (len(text) + 1) ** mixing.TEMPER for name, text in sources}
    assert shares["large"] / sum(shares.values()) == pytest.approx(sizes["large"] / sum(sizes.values()), rel=0.03)
    k = np.array(list(shares.values()))
    plan = mixing.frame_slots(k, k)
    large = list(shares).index("large")
    placed = np.cumsum([source == large for _, source, _ in plan])
    assert np.abs(placed - (np.arange(len(plan)) + 1) * k[large] / k.sum()).max() < 1


def test_mix_places_every_row_and_keeps_columns(spark):
    rows = [(i, "x" * (i % 90), "abc"[i % 3] if i % 10 else None, i) for i in range(400)] + [(1, "x", "b", 1), (None, None, "a", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long").withColumn("place", F.col("slot")).withColumn("_place", F.col("slot"))
    placed = mixing.mix(docs, block_chars=200).collect()
    assert len(placed) == len(rows)
    blocks = defaultdict(set)
    for r in placed:
        blocks[r["slot"]].add((r["source"], r["block"]))
    assert all(len(b) == 1 for b in blocks.values())
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packed_pieces_restore_every_document(spark):
    texts = ["", None, "a b c", "word " * 5_000, "né à l'été, 日本 \u00a0 \x1c<|endoftext|>"] + [f"text {i} " * (i * 7 % 300) for i in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), TOKENIZER, capacity=256).collect()
    tokenizer, docs, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for i, text in rows:
        ids = b"".join(bytes(p["ids"]) for p in sorted(docs[i], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    short = 0
    for parts in sequences.values():
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 256
        short += end < 256
    assert short <= 3  # one unfinished sequence per partition


@pytest.mark.parametrize("block", [1, 3, 1_000])
def test_token_counts_across_blocks(spark, block):
    path = scratch_path(spark, "made-token-files")
    streams = [[5, 6, 9, 9, 7, 9], [9], [1, 2, 3, 4, 5, 6, 7], [4, 9, 8]]  # invented ids, 9 ends a document
    rows = [(bytearray(np.array(s, "<u2").tobytes()),) for s in streams]
    ids = spark.createDataFrame(rows, "ids binary").repartition(4)
    # The line separator adds an id 10 after each stream.
    ids.selectExpr("cast(ids as string)").write.option("lineSep", "\n\0").text(path)
    found = token_files.count_tokens(spark, path, end_id=9, block_tokens=block).orderBy("file", "number").collect()
    by_file = defaultdict(list)
    for r in found:
        by_file[r["file"]].append((r["number"], r["start"], r["n_tokens"], r["ended"]))
    joined = sorted(by_file.values(), key=str)
    streamed = []
    for file in sorted(by_file):
        with open(file.removeprefix("file:"), "rb") as f:
            data, start, docs = np.frombuffer(f.read(), "<u2"), 0, []
        for stop in np.flatnonzero(data == 9):
            docs.append((len(docs), start, int(stop) - start, True))
            start = int(stop) + 1
        if start < len(data):
            docs.append((len(docs), start, len(data) - start, False))
        streamed.append(docs)
    assert joined == sorted(streamed, key=str)


def test_token_counts_of_many_small_files(spark):
    """Far more files than tasks, so that a task reads several of them."""
    path = scratch_path(spark, "many-token-files")
    streams = [[7] * i + [9] + [8] * (i % 3) + [9] for i in range(100)]  # invented ids, 9 ends a document
    rows = [(i, bytearray(np.array(s[:-1], "<u2").tobytes())) for i, s in enumerate(streams)]
    ids = spark.createDataFrame(rows, "stream int, ids binary").repartition(4)
    ids.selectExpr("stream", "cast(ids as string)").write.partitionBy("stream").option("lineSep", "\t\0").text(path)
    by_stream = defaultdict(list)
    for r in token_files.count_tokens(spark, path, end_id=9).collect():
        by_stream[int(r["file"].split("stream=")[1].split("/")[0])].append((r["number"], r["start"], r["n_tokens"], r["ended"]))
    assert {i: sorted(docs) for i, docs in by_stream.items()} == {i: [(0, 0, i, True), (1, i + 1, i % 3, True)] for i in range(100)}


def test_sequences_follow_the_order_of_the_written_mix(spark):
    """Later files are larger, and Spark reads large files first."""
    path = scratch_path(spark, "ordered-documents")
    rows = [(i, " ".join(str(j * j) for j in range(2_000 + 100 * i)), -i) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, place long").repartitionByRange(20, "doc_id").sortWithinPartitions("doc_id").write.parquet(path)
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(path), path).where("start = 0").orderBy("sequence_id", "offset").collect()
    assert [p["doc_id"] for p in pieces] == list(range(40))
