"""Ranked lexical search over an index that is stratified by document length.

Documents with the same length normaliser m form a stratum. In a stratum, what a
term adds to a score depends on its count tf alone, so impacts are computed once for
each tf, and the highest tf of each term bounds what any document there can score.
Strata are visited from the highest bound down, and a query skips those that cannot
reach its current results. All scores are whole numbers, so the results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.common import stored

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z become lower case.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
QUERIES = 500  # queries ranked in one pass over the index
SLICE = 1000  # documents scored together
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last among equals

POSTING_TYPES = "doc_id long, n_terms long, terms binary, counts binary"
POSTINGS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])
HITS = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes | str | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").translate(TO_TERMS).split()


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document, its number of terms, and the numbers and counts of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                known = [i for i in map(vocabulary.get, words) if i is not None]
                terms, counts = np.unique(np.array(known, np.int32), return_counts=True)
                rows.append((len(words), terms.tobytes(), counts.astype(np.int64).tobytes()))
            columns = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), POSTINGS.types[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, schema=POSTINGS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, POSTING_TYPES)


def _document_counts(index: DataFrame, size: int) -> np.ndarray:
    """Documents holding each term; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(n[held])], ["term", "n"])

    found = np.zeros(size, np.int64)
    for row in index.select("terms").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


class Ranking:
    """The best documents of each query, from strata that come in any order."""

    def __init__(self, queries: list[dict[int, int]], size: int, top: int):
        """queries: per query, the weight of each term times its repeats."""
        # Sums of whole numbers are exact in floating point up to 2 ** 53.
        kind = np.float64 if max((sum(q.values()) for q in queries), default=0) * 10**6 < 2**53 else np.int64
        self.terms = [np.fromiter(q, np.int64, len(q)) for q in queries]
        self.weights = [np.fromiter(q.values(), np.int64, len(q)).astype(kind) for q in queries]
        self.matrix = np.zeros((size, len(queries)), kind)
        for i, (terms, weights) in enumerate(zip(self.terms, self.weights)):
            self.matrix[terms, i] = weights
        self.kind, self.size, self.top = kind, size, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and ids
        self.least = np.ones(len(queries), np.int64)  # a score under this is of no use

    def visit(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Score documents (ids, m) with postings (position of the document, term, tf)."""
        strata, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, stratum[doc]))
        doc, term, tf = doc[order], term[order], tf[order]
        new = np.flatnonzero(np.diff(stratum[doc], prepend=-1) | np.diff(tf, prepend=-1))
        once = (10**9 * tf[new] // (1000 * tf[new] + 8 * m[doc[new]])).astype(self.kind)  # one impact for each tf of a stratum
        impact = np.repeat(once, np.diff(new, append=len(tf)))

        highest = np.zeros((len(strata), self.size), self.kind)
        highest[stratum[doc], term] = impact  # by ascending tf: the last one, which stays, is the highest
        bounds = highest @ self.matrix
        impacts = np.zeros((self.size, len(ids)), self.kind)
        impacts[term, doc] = impact
        for s in np.argsort(-bounds.max(axis=1)):
            members = np.flatnonzero(stratum == s)
            for q in np.flatnonzero(bounds[s] >= self.least):
                rows = impacts[self.terms[q]]
                self._keep(q, (self.weights[q] @ (rows if len(members) == len(ids) else rows[:, members])).astype(np.int64), ids[members])

    def _keep(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[q]
        if good.any():
            scores, ids = np.concatenate([self.best[q][0], scores[good]]), np.concatenate([self.best[q][1], ids[good]])
            first = np.lexsort((ids, -scores))[: self.top]
            self.best[q] = scores[first], ids[first]
            if len(first) == self.top:
                self.least[q] = scores[first[-1]]


def _hits(strata: DataFrame, queries: list[dict[int, int]], size: int, top: int) -> DataFrame:
    """The best documents of each query in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, size, top)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                terms = part.column("terms").to_pylist()
                doc = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
                term, tf = np.frombuffer(b"".join(terms), np.int32), np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int64)
                if len(doc):
                    ranking.visit(part.column("doc_id").fill_null(NO_ID).to_numpy(), part.column("m").to_numpy(), doc, term, tf)
        scores, ids = (np.concatenate([b[k] for b in ranking.best] or [np.zeros(0, np.int64)]) for k in (0, 1))
        query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(b[0]) for b in ranking.best])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], schema=HITS)

    return strata.mapInArrow(run, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The `top` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it, and repeated terms
    of a query count again. Documents are ranked by score, then by id (null last); those
    that share no term with the query are not returned, and null texts have no terms.
    Repeated rows of `docs` are documents of their own; equal rows of `queries` count once.
    Queries are taken in blocks of about 500, each with one pass over all documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-asked.count() // QUERIES))
    results = None
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        repeats = [Counter(terms_of(item["text"])) for item in items]
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for r in repeats for t in r))}
        index = stored(_index(docs, vocabulary), "postings")
        total = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
        held = _document_counts(index, len(vocabulary)) if vocabulary else np.zeros(0, np.int64)
        weight = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * int(df) + 1))) for df in held]
        weighted = [{vocabulary[t]: n * weight[vocabulary[t]] for t, n in r.items()} for r in repeats]
        m = F.lit(25) + F.expr(f"(75 * cast(n_terms as decimal(38, 0)) * {total[0]}) div {total[1]}")
        strata = index.where(F.length("terms") > 0).select("doc_id", m.cast("long").alias("m"), "terms", "counts")
        strata = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "query int, item_id long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = _hits(strata, weighted, len(vocabulary), top).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        found = hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
    return results
