"""Credentials in texts, told from examples by who else has them.

Three patterns find assigned secrets, cloud access keys and long hexadecimal strings;
a fourth finds other long strings that look random. Every value is then looked up in
the whole corpus: one that many owners have is an example that was copied around, one
that stays with its owner and looks random may be live, and is reported as such.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
KEYWORDS = re.compile(r"password|passwd|secret|token|api_?key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ["assign", "access", "hex", "live"]  # in the order of spans with one start
LEAST_ENTROPY = 2.5  # bits a character; words repeated or counted up stay below
PLACEHOLDER = re.compile(r"example|sample|changeme|placeholder|dummy|your|x{4}|1234567|abcdef", re.IGNORECASE)
MAX_OWNERS = 2  # a fork or a mirror often has a second owner

FOUND_TYPES = "doc_id long, owner string, repository string, n_assign long, n_access long, n_hex long, base string, values array<struct<start: int, end: int, value: binary>>"
FOUND = pa.schema([
    ("doc_id", pa.int64()), ("owner", pa.string()), ("repository", pa.string()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
    ("base", pa.string()), ("values", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))),
])


def looks_random(value: str) -> bool:
    """Letters and digits mixed without much repetition, and no word that marks an example."""
    if value.isalpha() or not any(c.isalpha() for c in value) or PLACEHOLDER.search(value):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_ENTROPY


def find_candidates(text: str) -> tuple[list[tuple[int, int, int]], dict[tuple[int, int], str]]:
    """(start, kind, end) of every match of the three patterns, and the random-looking values by place."""
    spans, values = [], {}
    if KEYWORDS.search(text.lower()):
        for m in ASSIGNED.finditer(text):
            if m.end(2) - m.start(2) >= 8:
                spans.append((m.start(), 0, m.end()))
                values[m.span(2)] = m[2]
    for kind, pattern, least in ((1, ACCESS_KEY, 16), (2, HEXADECIMAL, 32)):
        for m in pattern.finditer(text) if kind == 2 or "AKIA" in text else ():
            if m.end() - m.start() >= least:
                spans.append((m.start(), kind, m.end()))
                values[m.span()] = m[0]
    reached = 0
    for start, end in sorted({*values, *(m.span() for m in OPAQUE.finditer(text))}, key=lambda s: (s[0], -s[1])):
        if start < reached:  # part of a value that was taken
            values.pop((start, end), None)
        elif looks_random(text[start:end]):
            values[start, end], reached = text[start:end], end
        else:
            values.pop((start, end), None)
    return sorted(spans), values


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            spans, values = find_candidates(text.as_py() or "")
            n = Counter(kind for _, kind, _ in spans)
            named = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
            digests = [{"start": s, "end": e, "value": hashlib.sha256(v.encode()).digest()} for (s, e), v in values.items()]
            rows.append((n[0], n[1], n[2], named, digests))
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types[3:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "owner", "repository")), *columns], schema=FOUND)


def find_credentials(docs: DataFrame, repository: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Per document (doc_id, text, and a column `owner/name` for its repository), the credentials in it.

    Output: doc_id; n_assign, n_access, n_hex: matches of the three patterns, and
    base_sha256, a digest of their places; spans: their places and those of live-looking
    values, as kind:start:end in characters; n_live; n_copied: random-looking values that
    over `max_owners` owners have. A null text is empty, documents without a repository
    count as one owner's, and repeated rows each give a row.
    """
    name = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.substring_index(name, "/", 1).alias("owner"), name.alias("repository"),
    )
    found = stored(source.mapInArrow(_scan, FOUND_TYPES).withColumn("row", F.monotonically_increasing_id()), "credentials")
    values = found.select("row", "owner", "repository", F.inline("values"))
    # One row for each value and repository first, so that a value copied everywhere reaches no task as a whole.
    places = values.select("value", "owner", "repository").distinct()
    spread = places.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    judged = values.join(spread, "value").withColumn("live", F.col("owners") <= max_owners)
    live = F.when(F.col("live"), F.struct("start", F.lit(KINDS.index("live")).alias("kind"), "end"))
    by_row = judged.groupBy("row").agg(
        F.collect_list(live).alias("live"), F.sum((~F.col("live")).cast("long")).alias("n_copied"), F.max("repositories").alias("most_repositories")
    )
    parts = F.expr("transform(filter(split(base, ','), s -> s <> ''), s -> split(s, ':'))")
    kinds = F.array(*map(F.lit, KINDS))
    base = F.transform(parts, lambda p: F.struct(p[1].cast("int").alias("start"), (F.array_position(kinds, p[0]) - 1).cast("int").alias("kind"), p[2].cast("int").alias("end")))
    every = F.array_sort(F.concat(base, F.coalesce("live", F.expr("array()").cast("array<struct<start: int, kind: int, end: int>>"))))
    spans = F.array_join(F.transform(every, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")
    return found.join(by_row, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), spans.alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
