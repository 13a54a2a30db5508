"""Scoring texts with a hashed maximum-entropy language model.

The model predicts each word from the word before it, the word before that
(skipping one) and both together. The probability is factored into classes: a
tree puts words of similar frequency into classes of at most BRANCHES, and these
into classes again, so that frequent words need few steps and all classes of a
level hold about as much text. Each step is a softmax over the members of one
class, whose scores add up a weight for each feature.

Every word has its place: the SENT most frequent ones each have their own, the
others share places by their hash, where a word's part follows its count. The
number of shared places and of hashed features grows with the corpus.

Training goes through all texts once, in ROUNDS parts. In each, every task follows
the gradient on its own texts, and the weights of all tasks are averaged for the
next. Counts of all words come from the whole corpus: the most frequent are sent
to every task, and the others are joined.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import stored

BRANCHES = 16  # members of a class, at most
SENT = 1 << 17  # words that every task holds
SHARED_PLACES = 1 << 16  # for all other words, at most; one for PER_PLACE of them
PER_PLACE = 16
FEATURES = 3
MIN_CONTEXTS, MAX_CONTEXTS = 1 << 14, 1 << 16  # hashed pairs of a context and a class, of each feature; and tokens per gradient update
TOKENS_PER_CONTEXT = 1_024
ROUNDS = 2
RATE = 0.15
BATCH = 16_384  # tokens scored at a time
END = b" "  # stands for the end of a text; no word is a space
RARE = 1 << 62  # marks the hash of a word that tasks don't hold


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 2  # leaves a bit that tells hashes from ranks


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


@dataclass
class ClassTree:
    """The steps from the root to each place: steps[first[p] : first[p] + depth[p]] are class * BRANCHES + member."""

    first: np.ndarray
    depth: np.ndarray
    steps: np.ndarray
    bias: np.ndarray  # log share of each member in its class: member, class


def class_tree(mass: np.ndarray) -> ClassTree:
    """The tree with the fewest steps a token for places of this mass, by Huffman's method."""
    n = len(mass)
    # Empty places fill up the lowest class, so that all others are full.
    spare = -(n - 1) % (BRANCHES - 1) if n > 1 else BRANCHES - 1
    leaves = [*np.asarray(mass, float).tolist(), *[0.0] * spare]
    heap = [(m, i) for i, m in enumerate(leaves)]
    heapq.heapify(heap)
    members: list[list[tuple[float, int]]] = []
    while len(heap) > 1:
        lowest = [heapq.heappop(heap) for _ in range(BRANCHES)]
        heapq.heappush(heap, (sum(m for m, _ in lowest), len(leaves) + len(members)))
        members.append(lowest)
    paths: dict[int, tuple[int, ...]] = {len(leaves) + len(members) - 1: ()}
    for c in reversed(range(len(members))):
        above = paths.pop(len(leaves) + c)
        for at, (_, child) in enumerate(members[c]):
            paths[child] = (*above, c * BRANCHES + at)
    depth = np.array([len(paths[i]) for i in range(n)], np.int64)
    shares = np.array([[m for m, _ in c] for c in members])
    # An empty place keeps a score so low that it takes no probability.
    bias = np.log(np.maximum(shares.T / shares.sum(1), 1e-12)).astype(np.float32, order="C")
    return ClassTree(np.cumsum(depth) - depth, depth, np.array([s for i in range(n) for s in paths[i]], np.int32), bias)


@dataclass
class LanguageModel:
    hashes: np.ndarray  # of the most frequent words, the most frequent first
    counts: np.ndarray
    n_tokens: int
    n_words: int
    shared: np.ndarray  # of each shared place, the counts + 1 of its words, and 1 for an unseen one
    tree: ClassTree
    weights: np.ndarray  # feature, member, context


class WordNumbers(dict):
    """Rank of a frequent word, its hash (far larger) for any other; filled as words turn up."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.ranks = dict(zip(hashes.tolist(), range(len(hashes))))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = word_hash(word)
        value = self[word] = self.ranks.get(value, value | RARE)
        return value


def contexts(v: np.ndarray, end: int) -> np.ndarray:
    """Hash of each feature of each token, from the numbers of the tokens of whole texts."""
    one = np.concatenate([[end], v[:-1]])
    two = np.concatenate([[end], one[:-1]])
    two[one == end] = end  # nothing reaches over the start of a text
    a, b = one.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), two.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.stack([a, b, (a ^ (b >> np.uint64(7))) * np.uint64(0x165667B19E3779F9)])


def steps_of(model: LanguageModel, v: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each step of each token: its class, member and row of weights by feature; and the number of steps of each token."""
    tree = model.tree
    place = np.where(v < RARE, v, len(model.hashes) + v % len(model.shared))
    depth = tree.depth[place]
    ends = np.cumsum(depth)
    step = tree.steps[np.repeat(tree.first[place] - ends + depth, depth) + np.arange(ends[-1])]
    group = step // BRANCHES
    mixed = (np.repeat(near, depth, axis=1) ^ (group.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))) * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(65 - model.weights.shape[2].bit_length())
    return group, step % BRANCHES, (mixed >> shift).astype(np.int64), depth


def member_scores(model: LanguageModel, group: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each step, the weight of each member (first axis) of the class, in proportion to its probability."""
    scores = model.tree.bias.take(group, 1)
    for table, row in zip(model.weights, rows):
        scores += table.take(row, 1)
    np.exp(np.minimum(scores, 60, out=scores), out=scores)  # scores are logarithms of shares, moved by small weights
    return scores


def _step(weights: np.ndarray, square: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """One AdaGrad update; contexts that do not occur stay as they are."""
    for w, s, g in zip(weights, square, gradient):
        total = np.bincount(rows, g, len(w)).astype(np.float32)
        s += total * total
        w -= RATE * total / np.sqrt(s + 1)


def _train(shared, end: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(shared.value, weights=shared.value.weights.copy())  # the next task of this worker starts from the shared ones
        numbers, seen, squares = WordNumbers(model.hashes), 0, np.zeros_like(model.weights)
        for v, near in _pieces(batches, numbers, end, model.weights.shape[2]):
            group, member, rows, _ = steps_of(model, v, near)
            pull = member_scores(model, group, rows)
            pull /= pull.sum(0)
            pull[member, np.arange(len(member))] -= 1
            pull = pull.astype(np.float64)  # as sums need it
            for x, s, r in zip(model.weights, squares, rows):
                _step(x, s, r, pull)
            seen += len(v)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([model.weights.tobytes()])], ["n", "weights"])

    return train


def _pieces(batches: Iterator[pa.RecordBatch], numbers: WordNumbers, end: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and contexts of consecutive tokens, about `size` at a time; long texts are cut after their contexts are known."""

    def cut(held: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        v = np.concatenate(held)
        n = max(1, len(v) // size)
        yield from zip(np.array_split(v, n), np.array_split(contexts(v, end), n, axis=1))

    held, n = [], 0
    for batch in batches:
        for text in batch.column("text"):
            tokens = tokens_of(text.as_py())
            held.append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)))
            n += len(tokens)
            if n >= size:
                yield from cut(held)
                held, n = [], 0
    if held:
        yield from cut(held)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch.column("text"):
            counts.update(tokens_of(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array([word_hash(w) for w in counts], pa.int64()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash), n for every distinct token of `docs` (text)."""
    return docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def untrained(counts: DataFrame) -> LanguageModel:
    """The model before training, which gives every word its share of the `counts`."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SENT).toPandas()
    hashes, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    places = min(max(1, (total[1] - len(n)) // PER_PLACE), SHARED_PLACES)
    shared = np.ones(places)
    if total[1] > len(n):
        mass = counts.groupBy(((F.col("word") + F.lit(RARE)) % places).alias("place")).agg(F.sum(F.col("n") + 1).alias("mass")).toPandas()
        shared[mass["place"]] += mass["mass"]
        shared -= np.bincount((hashes | RARE) % places, n + 1.0, places)  # these have their own
    size = 1 << int(math.log2(min(max(total[0] / TOKENS_PER_CONTEXT, MIN_CONTEXTS), MAX_CONTEXTS)))
    weights = np.zeros((FEATURES, BRANCHES, size), np.float32)
    return LanguageModel(hashes, n, int(total[0]), int(total[1]), shared, class_tree(np.append(n + 1.0, shared)), weights)


def learn(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit on all of `docs` (text), whose `counts` are given."""
    model = untrained(counts)
    if not model.n_tokens:
        return model
    end = WordNumbers(model.hashes)[END]
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        tasks = docs.where(part == turn).select("text").mapInArrow(_train(shared, end), "n double, weights binary").rdd
        parts = tasks.map(lambda r: (r["n"], np.float32(r["n"]) * np.frombuffer(r["weights"], np.float32)))
        # Few arrays are added at a time, so that few reach the driver.
        depth = max(2, math.ceil(math.log(max(tasks.getNumPartitions(), 2), 6)))
        seen, weights = parts.treeAggregate((0.0, np.float32(0)), _added, _added, depth)
        if seen:
            model.weights = (weights / np.float32(seen)).reshape(model.weights.shape)
    return model


def _added(a: tuple[float, np.ndarray], b: tuple[float, np.ndarray]) -> tuple[float, np.ndarray]:
    return a[0] + b[0], a[1] + b[1]


def log10_of_texts(model: LanguageModel, texts: list[np.ndarray], end: int) -> np.ndarray:
    """log10 probability of each text, given the numbers of its tokens; for a rare word, that of an unseen one."""
    size = np.array([len(v) for v in texts])
    v = np.concatenate(texts)
    near, found = contexts(v, end), np.empty(len(v))
    for at in range(0, len(v), BATCH):
        part = slice(at, at + BATCH)
        group, member, rows, depth = steps_of(model, v[part], near[:, part])
        scores = member_scores(model, group, rows)
        p = scores[member, np.arange(len(group))] / scores.sum(0)
        found[part] = np.add.reduceat(np.log10(np.maximum(p, 1e-30), dtype=np.float64), np.cumsum(depth) - depth)
    found -= np.where(v < RARE, 0.0, np.log10(model.shared)[v % len(model.shared)])
    return np.add.reduceat(found, np.cumsum(size) - size)


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers, logs = WordNumbers(model.hashes), np.append(np.log10(model.counts + 1.0), 0.0)
        end = numbers[END]
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                split = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in map(tokens_of, part.column("text").to_pylist())]
                size = np.array([len(v) for v in split])
                v, first = np.concatenate(split), np.cumsum(size) - size
                rare = [np.unique(x[x >= RARE] ^ RARE, return_counts=True) for x in split]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(size), pa.array(np.add.reduceat((v < RARE).astype(np.int64), first)),
                        pa.array(np.add.reduceat(logs[np.minimum(v, len(logs) - 1)], first)), pa.array(log10_of_texts(model, split, end)),
                        pa.array([r[0] for r in rare], pa.list_(pa.int64())), pa.array([r[1] for r in rare], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_tokens", "n_sent", "base", "found", "rare", "times"],
                )

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text), under a model and counts learnt from `training` (text).

    n_tokens counts the words and the end of the text, n_known those that occur
    in training, train_tokens all training tokens. base_score is the log10
    probability under add-one word counts, score that under the model. A null
    text is an empty one. Without training texts every word is unseen. The score
    of a text depends on nothing but the text and the model.
    """
    counts = stored(word_counts(training), "word-counts")
    model = learn(training, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    types = "doc_id long, n_tokens long, n_sent long, base double, found double, rare array<long>, times array<long>"
    rows = docs.select("doc_id", "text").mapInArrow(_score(shared), types)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
    known = rare.join(counts, "word").groupBy("row").agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return rows.join(known, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_sent") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)).alias("base_score"),
        (F.col("found") + logs).alias("score"),
    )
