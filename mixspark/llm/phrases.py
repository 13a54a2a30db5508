"""Frequent phrases of each language, mined by dynamic itemset counting.

The documents are cut into shards that are scanned in a cycle. Words are counted
from the first scan on. A longer phrase joins in with the scan after both of its
subphrases (without its last, without its first word) have reached the threshold,
and is counted for one full cycle, wherever in the cycle it began. Lengths are so
counted side by side, and phrases with a rare part are never counted at all.

When a phrase may be counted is read from a table of hashed cells that holds, for
each length, the scan at which a cell's first phrase reached the threshold. Phrases
that share a cell can only be counted needlessly: all counts are by whole phrase,
over each document once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixspark.llm.common import stored
from mixspark.session import scratch_path

# Characters that end a piece become a full stop, tabs become spaces, and A-Z lower case.
TO_PIECES = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK = 8 << 20  # bytes of text counted at a time
NEVER = 255
MIN_CELLS, MAX_CELLS = 1 << 20, 1 << 26  # cells for each length, one byte each; 26 bits number a cell
WORDS_PER_CELL = 16
BITMAP = 32768  # bits in one value of Spark's bitmap functions

COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary()), ("cell", pa.int64()), ("start", pa.int32()), ("n", pa.int64())])
COUNT_TYPES = "lang string, words int, phrase binary, cell long, start int, n long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, translated text) in chunks that end where a piece ends."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def flush():
        for lang, texts in held.items():
            data, at = b".".join([*texts, b""]), 0
            while len(data) - at > 2 * CHUNK and (end := data.find(b".", at + CHUNK)) >= 0:
                yield lang, data[at:end]
                at = end
            yield lang, data[at:]
        held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py().translate(TO_PIECES)
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK:
                yield from flush()
                size = 0
    yield from flush()


def _distinct(ids: np.ndarray, at: np.ndarray, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index in `at` of the first, and number, of each distinct phrase that starts at one of the positions `at`."""
    _, first, group, n = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    if any((ids[at + k] != ids[at[first] + k][group]).any() for k in range(length)):  # two phrases with one code
        _, first, n = np.unique(np.stack([ids[at + k] for k in range(length)], axis=1), axis=0, return_index=True, return_counts=True)
    return first, n


def _cell(codes: np.ndarray) -> np.ndarray:
    """The top 26 of the mixed bits."""
    return ((codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(38)).astype(np.int64)


def count_phrases(lang: str, data: bytes, reached: np.ndarray | None, step: int, cycle: int, max_words: int) -> Iterator[tuple]:
    """(words, phrases, cells, starts, counts) of a chunk: of each length, the phrases that scan `step` has to count.

    The chunk holds a word or a full stop. `reached[k - 1]` has, by cell, the scan from which phrases of k words count as frequent.
    """
    text = pa.array([data.replace(b".", b" . ").strip()], pa.string())
    words = pc.ascii_split_whitespace(text).values.dictionary_encode()
    ids, known = words.indices.to_numpy(), words.dictionary.cast(pa.binary())
    each, seed = known.to_pylist(), zlib.crc32(lang.encode()) << 32
    stop = each.index(b".") if b"." in each else -1
    code = np.array([(zlib.crc32(word) | seed) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF for word in each], np.uint64)
    if step < cycle:
        n = np.bincount(ids, minlength=len(known))
        keep = np.flatnonzero(np.arange(len(known)) != stop)
        yield 0, pa.array([b""], pa.binary()), np.zeros(1, np.int64), np.zeros(1, np.int32), n[keep].sum(keepdims=True)
        yield 1, known.take(pa.array(keep)), _cell(code[keep]), np.zeros(len(keep), np.int32), n[keep]
    if reached is None:
        return
    last = reached.shape[1] - 1
    since = np.where(np.arange(len(known)) == stop, NEVER, reached[0][_cell(code) & last])[ids]
    at = np.flatnonzero(since != NEVER)  # where frequent phrases start: words, then ever longer ones
    since, codes = since[at], code[ids[at]]
    for length in range(2, max_words + 1):
        next_to = np.flatnonzero(at[1:] == at[:-1] + 1)
        at, start = at[next_to], np.maximum(since[next_to], since[next_to + 1])
        codes = codes[next_to] * np.uint64(0x100000001B3) + code[ids[at + length - 1]]
        now = np.flatnonzero(start.astype(np.int32) + cycle > step)
        if len(now):
            first, n = _distinct(ids, at[now], codes[now], length)
            first = now[first]
            parts = [known.take(pa.array(ids[at[first] + k])) for k in range(length)]
            yield length, pc.binary_join_element_wise(*parts, b" "), _cell(codes[first]), start[first], n
        if length < max_words:
            since = reached[length - 1][_cell(codes) & last]
            frequent = np.flatnonzero(since != NEVER)
            at, codes, since = at[frequent], codes[frequent], np.maximum(since, start)[frequent]


def _scan(shard: DataFrame, reached, step: int, cycle: int, max_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = reached.value if reached else None
        for lang, data in _chunks(batches):
            for length, phrases, cells, starts, n in count_phrases(lang, data, table, step, cycle, max_words):
                same = [pa.repeat(pa.scalar(v, t), len(phrases)) for v, t in ((lang, pa.string()), (length, pa.int32()))]
                columns = [*same, phrases, pa.array(cells), pa.array(starts.astype(np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, schema=COUNTS)

    return shard.mapInArrow(run, COUNT_TYPES)


def _frequent_cells(totals: DataFrame, min_count: int, max_words: int, cells: int) -> list:
    """The cells of frequent phrases as bitmaps: few rows, however many phrases there are."""
    frequent = totals.where((F.col("n") >= min_count) & F.col("words").between(1, max_words - 1))
    number = F.pmod("cell", F.lit(cells)) + 1
    return frequent.groupBy("words", F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    ).collect()


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, shards: int = 3) -> DataFrame:
    """lang, words, phrase, n of every word and phrase that occurs `min_count` times or more in its language.

    A row with words = 0 holds the number of all words of the language. Each scan
    writes the running totals; a phrase that was rare over its full cycle is left out.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-shards")
    lang, text = F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    docs.select(lang, text, (F.monotonically_increasing_id() % shards).cast("int").alias("shard")).write.partitionBy("shard").parquet(path)
    table = spark.read.schema("lang string, text binary, shard int").parquet(path)

    totals, reached, sent, step, last = None, None, None, 0, 0
    while step < last + shards:
        counted = _scan(table.where(F.col("shard") == step % shards), sent, step, shards, max_words)
        both = counted if totals is None else totals.unionByName(counted)
        summed = both.groupBy("lang", "words", "phrase", "cell", "start").agg(F.sum("n").alias("n"))
        ended = F.col("start") + shards <= step + 1
        totals = stored(summed.where((F.col("words") == 0) | (F.col("n") >= min_count) | ~ended), "phrase-totals")
        if reached is None:
            seen = totals.where("words = 0").agg(F.sum("n")).first()[0] or 0
            cells = min(MAX_CELLS, max(MIN_CELLS, 1 << (seen * shards // WORDS_PER_CELL).bit_length()))
            reached = np.full((max_words - 1, cells), NEVER, np.uint8)
        step += 1
        for row in _frequent_cells(totals, min_count, max_words, reached.shape[1]):
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
            part = reached[row["words"] - 1, (row["bucket"] - 1) * BITMAP :][:BITMAP]
            new = (bits[: len(part)] == 1) & (part == NEVER)
            if new.any():
                part[new] = last = step
        if last == step or sent is None:
            if sent:
                sent.unpersist()
            sent = spark.sparkContext.broadcast(reached)
    return totals.select("lang", "words", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, shards: int = 3) -> DataFrame:
    """The phrases of each language whose words most attract each other.

    Input columns: text, lang (null: `und`). A null text has no words, repeated rows
    count as often as they occur, and a table without frequent phrases gives no rows.
    A phrase of count a, cut into parts of counts l and r among n words, scores
    floor(1000 * a * n / (l * r)) at its weakest cut (the first of several). A phrase
    that only occurs inside one longer phrase is left out. Output: lang, rank, phrase,
    a, l, r, n, score for the first `top` of each language.
    """
    counts = frequent_phrases(docs, min_count, max_words, shards)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    parts = counts.where("words > 0")
    phrases = parts.where("words > 1")

    # A longer phrase is as frequent as one inside it only if all phrases between them are, so one word more is enough to look at.
    first, rest = F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")
    inside = phrases.where("words > 2").select("lang", F.explode(F.array(first, rest)).alias("phrase"), "n")
    whole = phrases.join(inside, ["lang", "phrase", "n"], "left_anti")

    cuts = whole.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = "cast({} as decimal(38, 0))"  # products may pass 64 bits
    score = F.expr(f"({exact.format('a')} * 1000 * {exact.format('total')}) div ({exact.format('l')} * {exact.format('r')})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Each part of a language names its own first phrases before they meet.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
