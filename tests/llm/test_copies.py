"""Exact and near copies against brute-force versions on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixspark.llm import exact_copies, near_copies
from mixspark.llm.components import connected_components

TYPES = "doc_id long, text string, row string"


def invented_texts(seed: int = 3) -> list[tuple]:
    """Rows with copies, near copies of several degrees, repeated rows, null and empty texts, null ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    bases = [[word() for _ in range(rng.choice([3, 5, 40, 120, 400]))] for _ in range(25)]
    rows = []
    for i in range(160):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
            words[rng.randrange(len(words))] = word()
        rows.append((i, rng.choice([" ", "  ", "\n"]).join(words), "extra"))
    return rows + rows[:3] + [(200, None, "x"), (201, "", "x"), (202, " \t", "x"), (None, "lone text", "x"), (None, "lone text", "y")]


def test_exact_copies_equal_grouping(spark):
    rows = invented_texts()
    found = exact_copies.mark_copies(spark.createDataFrame(rows, TYPES).repartition(7)).collect()
    groups: dict[str, list] = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    expected = Counter(
        (doc, min((d for d in docs if d is not None), default=None), len(docs)) for docs in groups.values() for doc in docs
    )
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    rows = invented_texts()
    left = exact_copies.drop_copies(spark.createDataFrame(rows, TYPES)).collect()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in left]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _ in rows})
    assert set(left[0].asDict()) == {"doc_id", "text", "row"}


def test_dropping_copies_leaves_other_columns_alone(spark):
    """Also those named like the columns that the work itself needs."""
    rows = [(1, "a b", 10), (1, "a b", 10), (2, "a  b", 20), (3, "c", 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long")
    docs = docs.select("*", *[F.col("_id").alias(c) for c in ("_key", "kept", "n", "text_key", "again_id", "_gone_id")])
    for drop in (exact_copies.drop_copies, near_copies.drop_near_copies):
        left = drop(docs)
        assert left.columns == docs.columns
        assert {(r["doc_id"], r["text"]) for r in left.collect()} >= {(1, "a b"), (3, "c")}
    assert sorted(tuple(r) for r in exact_copies.drop_copies(docs).collect()) == [(1, "a b", *[10] * 7), (3, "c", *[30] * 7)]


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1_500, 4])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    """Also with groups cut into small blocks."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = [r for r in invented_texts(5) if r[0] is not None]
    sets = [shingle_set(t) for _, t, _ in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both / len(sets[i] | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    first = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    expected = Counter((rows[i][0], first[root[i]], links[i]) for i in range(len(rows)))
    found = near_copies.find_near_copies(spark.createDataFrame(rows, TYPES)).collect()
    assert Counter((r["doc_id"], r["group_id"], r["n_links"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(set(root))


def test_dropping_near_copies_keeps_one_row_of_each_group(spark):
    """Also of rows that occur repeatedly with the same id and text."""
    docs = spark.createDataFrame(invented_texts(), TYPES)
    left = near_copies.drop_near_copies(docs).collect()
    assert len(left) == near_copies.find_near_copies(docs).where("kept").count()
    assert len({(r["doc_id"], r["text"]) for r in left}) == len(left)


def test_prefix_is_as_long_as_the_recall_allows():
    depth = near_copies.prefix_depth(0.8, 24, 0.999)
    assert 1 - (1 - 0.8**depth) ** 24 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 24


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(139, 150), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 150: 100}


def test_empty_tables(spark):
    none = spark.createDataFrame([], TYPES)
    assert exact_copies.mark_copies(none).count() == exact_copies.drop_copies(none).count() == 0
    assert near_copies.find_near_copies(none).count() == 0


def test_shingles_of_short_texts():
    hashes = near_copies.WordHashes()
    assert len(near_copies.shingles(None, hashes)) == 0
    assert len(near_copies.shingles("one two", hashes)) == 1
    assert np.array_equal(near_copies.shingles("a b  c", hashes), near_copies.shingles("a\nb c ", hashes))
