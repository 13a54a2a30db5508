"""Packing documents into fixed-length training sequences by harmonic classes.

A document of length in (C/(k+1), C/k] belongs to class k, for a capacity of C
tokens. A sequence of class k takes k whole documents of its class, and the
head of the next one fills it to the last token. The tail of that document
comes back as a shorter one. Every worker fills its own sequences, so nothing is
shuffled, and all but the last sequence of a worker are full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mixspark.llm.tokens import word_encoder

CAPACITY = 4096
CLASSES = 16  # documents shorter than C/16 share the last class, whose count varies
END_ID = 2
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECE_TYPES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int | None, int, np.ndarray, int]  # document, first token in it, ids, tokens of the document


class Packer:
    """Fills sequences as documents come in; holds back fewer than two sequences of each class."""

    def __init__(self, capacity: int, classes: int):
        self.capacity, self.classes = capacity, classes
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.held: dict[int, int] = defaultdict(int)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document or a part of one; yield the sequences it completes."""
        doc, start, ids, total = piece
        while len(ids) >= self.capacity:
            yield [(doc, start, ids[: self.capacity], total)]
            start, ids = start + self.capacity, ids[self.capacity :]
        if len(ids):
            k = min(self.capacity // len(ids), self.classes)
            self.open[k].append((doc, start, ids, total))
            self.held[k] += len(ids)
            if self.held[k] >= self.capacity:
                yield from self._close(k)

    def _close(self, k: int) -> Iterator[list[Piece]]:
        pieces, over = self.open.pop(k), self.held.pop(k) - self.capacity
        if over:
            doc, start, ids, total = pieces.pop()
            cut = len(ids) - over
            pieces.append((doc, start, ids[:cut], total))
            yield pieces
            yield from self.add((doc, start + cut, ids[cut:], total))
        else:
            yield pieces

    def rest(self) -> Iterator[list[Piece]]:
        """The unfinished sequences of all classes, joined; only the last one may have room left."""
        self.classes = 1
        left = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open.clear()
        self.held.clear()
        for doc, start, ids, total in left:
            self.open[1].append((doc, start, ids, total))
            self.held[1] += len(ids)
            if self.held[1] >= self.capacity:
                yield from self._close(1)
        if self.open[1]:
            yield self.open[1]


def _batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for i, pieces in enumerate(sequences):
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), ids.tobytes(), total, first_id + i, offset))
            offset += len(ids)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, classes: int = CLASSES) -> DataFrame:
    """Pieces of documents (doc_id, text) with their place in a sequence; each token lies in exactly one piece.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (packed little-endian 32-bit integers), doc_tokens (with the end id),
    sequence_id, offset (in the sequence, without gaps). A null or empty text is
    its end id alone. Repeated rows are packed as often as they occur.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, end = word_encoder(tokenizer_file), Packer(capacity, classes), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(b + end, "<u4") for b in encoder.encode(part.column("text").to_pylist())]
                full = [s for d, i in zip(part.column("doc_id").to_pylist(), ids) for s in packer.add((d, 0, i, len(i)))]
                if full:
                    yield _batch(full, next_id)
                    next_id += len(full)
        if left := list(packer.rest()):
            yield _batch(left, next_id)

    return docs.select("doc_id", "text").mapInArrow(fill, PIECE_TYPES)
