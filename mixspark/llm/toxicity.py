"""Toxic passages by maximum-scoring segments of token log-odds.

A lexicon of words and word beginnings is learnt from labelled documents: the
log-odds of an entry between toxic and clean documents, smoothed by a Dirichlet
prior centred on the overall share. Every other word costs a little, so a
passage scores high only where toxic words stand close together. One linear
scan finds all maximal scoring passages of a text. The highest passage score of
clean documents follows an extreme-value (Gumbel) law that shifts with the
logarithm of the text's length. The surprise of all passages of a text under that
law is added up, and labelled documents kept apart for it turn the sum into a
probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIXES = (4, 5, 6)  # lengths of word beginnings, written with a trailing "-"
EDGES = ".,;:!?\"'()[]{}<>*_-…«»„“”‘’¡¿"
MAX_LABELLED = 100_000  # labelled documents that the lexicon and the calibration learn from, at most
MAX_ENTRIES = 50_000  # lexicon entries kept, the most significant first
PRIOR = 10.0  # weight of the Dirichlet prior, in documents
MIN_TOXIC = 3  # toxic documents that an entry must occur in
COST = -0.5  # score of a word outside the lexicon
PASSAGE_TYPE = "array<struct<start:int,end:int,score:double>>"
SCORE_TYPE = f"struct<score:double,words:int,passages:{PASSAGE_TYPE}>"


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon scores; Gumbel location and scale of clean texts; slope and offset of the calibration."""

    lexicon: dict[str, float]
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, passages: list[list[float]], words: np.ndarray) -> np.ndarray:
        """For each text, the surprise of all its passages together, given their scores."""
        each = self.surprise(np.array([x for p in passages for x in p]), np.repeat(words, [len(p) for p in passages]))
        return np.bincount(np.repeat(np.arange(len(passages)), [len(p) for p in passages]), each, len(passages))

    def probability(self, passages: list[list[float]], words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.evidence(passages, words), -500, 500)))

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """-ln P(a clean text of this length has a passage scoring at least `best`)."""
        reduced = (best - self.location) / self.scale - np.log1p(words)
        tail = np.exp(-np.clip(reduced, -30, 600))
        return -np.log(np.where(tail > 1e-8, -np.expm1(-tail), tail) + 1e-300)


def entries_of(word: str) -> list[str]:
    """Lexicon entries that a word may match, the most specific first."""
    word = word.strip(EDGES).lower()
    return [word, *(word[:n] + "-" for n in reversed(PREFIXES) if len(word) >= n)] if word else []


class WordScores(dict):
    """Score by word as written, filled as words turn up; forgets all when it gets large."""

    def __init__(self, lexicon: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.lexicon, self.limit = lexicon, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        score = self[word] = next((self.lexicon[e] for e in entries_of(word) if e in self.lexicon), COST)
        return score


def passages_of(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments [start, end) of a score sequence, in order.

    The linear-time algorithm of Ruzzo and Tompa. Only words with a positive
    score can begin or end a segment, so the scan visits those alone. Each segment
    remembers the last one before it with a lower total, the next that a search
    has to look at, so that a very long text takes no more time a word.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, last with a lower total before
    for i in np.flatnonzero(scores > 0):
        start, end, low, high = int(i), int(i) + 1, float(total[i]), float(total[i + 1])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, _, low, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((start, end, low, high, j))
    return [(s, e, high - low) for s, e, low, high, _ in found]


def scan(text: str | None, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    words = (text or "").split()
    return len(words), passages_of(np.fromiter(map(scores.__getitem__, words), float, len(words)))


def _entry_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else clean).update({e for w in set((text or "").split()) for e in entries_of(w)})
        names = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"entry": names, "n_toxic": [toxic[e] for e in names], "n_clean": [clean[e] for e in names]})


def _learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}  # nothing to tell apart
    share = totals[0] / totals[1]
    toxic = F.col("n_toxic") + F.lit(PRIOR * share)
    clean = F.col("n_clean") + F.lit(PRIOR * (1 - share))
    log_odds = F.log(toxic / clean) - math.log(share / (1 - share))
    best = (
        labelled.select("text", "toxic").mapInPandas(_entry_counts, "entry string, n_toxic long, n_clean long")
        .groupBy("entry").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .where(F.col("n_toxic") >= MIN_TOXIC)
        .select("entry", "n_toxic", log_odds.alias("score"), (log_odds / F.sqrt(1 / toxic + 1 / clean)).alias("z"))
        .where("z > 3 and score > 1")
        .orderBy(F.desc("z"), "entry").limit(MAX_ENTRIES)
    ).collect()
    # A beginning that owes most of its count to one word says nothing about other words.
    counts = {r["entry"]: r["n_toxic"] for r in best}
    owed = {e for word, n in counts.items() if word[-1] != "-" for e in entries_of(word)[1:] if 2 * n >= counts.get(e, math.inf)}
    return {r["entry"]: r["score"] for r in best if r["entry"] not in owed}


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic 0/1).

    Uses at most MAX_LABELLED labels, chosen by a hash of the id. Null labels
    and ids are left out; a document labelled twice is toxic if any label says
    so. Every fourth document serves the calibration, the others the lexicon.
    Without both kinds of labels the model scores every text alike.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
        .withColumn("part", F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)))
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lexicon = _learn_lexicon(labelled.where("part > 0"))
    scored = labelled.where("part = 0").select("toxic", score_column(ToxicityModel(lexicon), labelled).alias("s"))
    held = scored.select("toxic", "s.words", F.col("s.passages.score").alias("scores")).toPandas()
    return _calibrated(lexicon, [list(x) for x in held["scores"]], held["words"].to_numpy(float), held["toxic"].to_numpy(float))


def _calibrated(lexicon: dict[str, float], passages: list[list[float]], words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Moments give the Gumbel law of clean texts, Newton steps the logistic calibration."""
    best = np.array([max(p, default=0.0) for p in passages])
    clean = best[toxic == 0]
    scale = max(float(np.std(clean)) * math.sqrt(6) / math.pi, 0.25) if len(clean) else 1.0
    location = float(np.mean(clean - scale * np.log1p(words[toxic == 0]))) - 0.5772 * scale if len(clean) else 0.0
    model = ToxicityModel(lexicon, location, scale)
    x = np.column_stack([np.ones(len(best)), model.evidence(passages, words)])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = np.array([0.0, 0.1])  # keeps the slope finite where the classes separate cleanly
        slope = x.T @ (toxic - p) - pull * at
        at += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-3), slope), -2, 2)
    return ToxicityModel(lexicon, location, scale, float(max(at[1], 0.0)), float(at[0]))


def score_column(model: ToxicityModel, docs: DataFrame):
    """Column over `docs.text`: probability of toxicity, number of words, and the toxic passages as word offsets."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORE_TYPE)
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value.lexicon)
        for batch in texts:
            found = [scan(text, scores) for text in batch]
            words = np.array([n for n, _ in found], dtype=float)
            chance = shared.value.probability([[p[2] for p in ps] for _, ps in found], words)
            passages = [[dict(zip(("start", "end", "score"), p)) for p in ps] for _, ps in found]
            yield pd.DataFrame({"score": chance, "words": words.astype("int32"), "passages": passages})

    return toxicity(docs["text"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `toxicity`: score in [0, 1], words, passages. A null text counts as empty and has no passage.

    A column `toxicity` of `docs` is replaced; score_column() leaves all columns as they are.
    """
    return docs.withColumn("toxicity", score_column(model, docs))
