"""Packing: lay tokenized documents into training sequences of fixed length.

Best-fit decreasing. Documents longer than a sequence are first cut into full windows, each a
sequence of its own; the rests and the shorter documents go, longest first, into the open
sequence with the least room that still holds them. A segment tree over remaining capacities
finds it in ``log2(capacity)`` steps.

Tokenizing is a map over documents: within a task every distinct word is encoded once, and a
document's ids are gathered from the words'. Only piece lengths are shuffled for packing, to
tasks of about ``PIECES_PER_TASK`` documents; what a task leaves open at its end is padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import Words, ranges, slices
from revmine.session import ship_library

CAPACITY = 4096
END_ID = 2
PIECES_PER_TASK = 200_000
# Words that a worker remembers the ids of before it starts anew; bounds its memory.
WORDS_KEPT = 3_000_000
_SLICE_BYTES = 4 << 20
_TREE_BITS = 32


class WordEncoder:
    """Token ids of words, each distinct word encoded once.

    Right for tokenizers that drop white space and never join text across it.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the number of ids of each word."""
        codes, where, back = np.unique(words.codes, return_index=True, return_inverse=True)
        if len(self.known) > WORDS_KEPT:
            self._clear()
        at = np.searchsorted(self.known, codes)
        new = np.ones(len(codes), bool) if not len(self.known) else self.known[np.minimum(at, len(self.known) - 1)] != codes
        if new.any():
            texts = [words.text(i) for i in where[new].tolist()]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            first = np.cumsum(count) - count + len(self.ids)
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])
            slot = at[new]
            self.known, self.first, self.count = (np.insert(*x) for x in (
                (self.known, slot, codes[new]), (self.first, slot, first), (self.count, slot, count)))
            at = np.searchsorted(self.known, codes)
        own = at[back]
        count = self.count[own]
        return self.ids[ranges(self.first[own], count)], count


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks that a worker runs: later tasks find most words known."""
    return WordEncoder(tokenizer)


def _cut(tokenizer, capacity: int, end_id: int):
    """Tokenize documents and cut them: a row for each window or rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer.value)
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = Words(batch.column("text"), lower=False)
            ids, count = encoder.encode(words)
            bounds = np.concatenate([[0], np.cumsum(count)])[words.bounds]
            rows, start, length, crc, total = [], [], [], [], []
            for i in range(batch.num_rows):
                own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                for a in range(0, len(own), capacity):
                    rows.append(i)
                    start.append(a)
                    length.append(min(capacity, len(own) - a))
                    crc.append(zlib.crc32(own[a:a + capacity].tobytes()))
                    total.append(len(own))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(total, pa.int64())})
    return run


class OpenSequences:
    """Open sequences by remaining room, in a segment tree over the possible rooms."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of ``length`` or more."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of each piece, for lengths in descending order."""
    tree, sequences = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = tree.take(length)
        if found is None:
            found = capacity, sequences
            sequences += 1
        room, sequence[i] = found
        offset[i] = capacity - room
        tree.put(room - length, found[1])
    return sequence, offset


def _pack(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        # A fixed order, so that a task that runs again gives the same sequences.
        pieces = pa.Table.from_batches(batches).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_fit_decreasing(pieces.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << _TREE_BITS
        yield from (pieces.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches(max_chunksize=50_000))
    return run


def pack(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, end_id: int = END_ID, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read where the job is started. Each
    document's ids are followed by ``end_id``. Returns ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``: the piece holds the document's ids from ``start`` on,
    at ``offset`` of the sequence; pieces of a sequence lie without gaps from offset 0.
    Null and empty texts are one piece holding ``end_id`` alone. Repeated rows are packed
    again each. Other columns are not read; an empty table gives no pieces.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.mapInArrow(_cut(tokenizer, capacity, end_id), schema)
    tasks = max(1, -(-documents.count() // pieces_per_task))
    return (pieces.repartition(tasks, "doc_id", "start")
            .mapInArrow(_pack(capacity), f"{schema}, sequence_id long, offset long"))
