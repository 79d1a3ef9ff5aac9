"""Benchmark decontamination: find passages of test items in documents.

Wu-Manber search for many patterns at once, with words as the symbols. A pattern is a window
of consecutive item words. Blocks of two words index a shift table: where a block occurs in
no pattern, the scan skips to the next position at which a pattern could end. Only where the
shift is zero does the block select a bucket of patterns with that ending, and these are
compared with the text word by word. Patterns of one length are searched together; the few
items shorter than a window have a table per length.

The items may be many: they are indexed in blocks of bounded size, and every block is
searched in every document. Documents never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.llm.text import ALPHANUMERIC, Words, mix, ranges, slices
from revmine.session import ship_library

WINDOW = 10
# Words of test items indexed, broadcast and searched at a time.
BLOCK_WORDS = 1_000_000
_LANE = 64
_SLOTS = 1 << 18
_TURN = np.uint64(0xD6E8FEB86659FD93)


def _slots(blocks: np.ndarray) -> np.ndarray:
    return (blocks % np.uint64(_SLOTS)).astype(np.int64)


class Patterns:
    """Windows of one length, ready to be searched."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(_SLOTS, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, _slots(self._blocks(windows.T, end)), self.length - 1 - end)
        suffix = self._blocks(windows.T, self.length - 1)
        order = np.argsort(suffix, kind="stable")
        self.windows, self.items, self.suffix = windows[order], items[order], suffix[order]

    def _blocks(self, codes: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """Codes of the blocks that end at the given positions of ``codes``."""
        return mix(codes[end - 1] * _TURN + codes[end]) if self.block == 2 else codes[end]

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(first word, pattern)`` of every occurrence within one text's words."""
        first, stop = bounds[:-1] + self.length - 1, bounds[1:]
        lanes = np.maximum(0, -(-(stop - first) // _LANE))
        at = np.repeat(first, lanes) + _LANE * ranges(np.zeros_like(lanes), lanes)
        stop = np.minimum(at + _LANE, np.repeat(stop, lanes))
        ends = []
        while len(at):
            shift = self.shift[_slots(self._blocks(codes, at))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        blocks = self._blocks(codes, end)
        low, high = np.searchsorted(self.suffix, blocks), np.searchsorted(self.suffix, blocks, "right")
        start, pattern = np.repeat(end - self.length + 1, high - low), ranges(low, high - low)
        for k in range(self.length):
            same = codes[start + k] == self.windows[pattern, k]
            start, pattern = start[same], pattern[same]
        return start, pattern


def index(items: list[tuple[int | None, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for test items ``(id, text)``, one for each pattern length."""
    words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    sizes = np.diff(words.bounds)
    lengths = np.minimum(sizes, window)
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        count = sizes[own] - length + 1
        starts = ranges(words.bounds[own], count)
        out.append(Patterns(words.codes[starts[:, None] + np.arange(length)], np.repeat(own, count)))
    return out


def _search(broadcast, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tables = broadcast.value
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC)
            n = len(words.codes)
            edge = np.zeros(n + 1, np.int64)
            found = []
            for table in tables:
                start, pattern = table.find(words.codes, words.bounds)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + table.length, -1)
                text = np.searchsorted(words.bounds, start, "right") - 1
                found.append(np.unique(text * len(ids) + table.items[pattern]))
            hit = np.cumsum(edge[:-1]) > 0
            marks, counts = [], np.zeros(batch.num_rows, np.int64)
            for i, old in enumerate(batch.column("marks").to_pylist()):
                own = hit[words.bounds[i]:words.bounds[i + 1]]
                if old:
                    own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                counts[i] = own.sum()
                marks.append(np.packbits(own).tobytes() if counts[i] else None)
            lists = [set(x or ()) for x in batch.column("items").to_pylist()]
            for pair in np.unique(np.concatenate(found)).tolist() if found else []:
                if ids[pair % len(ids)] is not None:
                    lists[pair // len(ids)].add(ids[pair % len(ids)])
            columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                       "n_hit": pa.array(counts), "items": pa.array([sorted(x) for x in lists], pa.list_(pa.int64()))}
            if keep_text:
                columns |= {"text": batch.column("text"), "marks": pa.array(marks, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _blocks_of(benchmark: DataFrame, id_column: str, text: str, block_words: int) -> Iterator[list]:
    """Items in lists of about ``block_words`` words at most; at least one, maybe empty, list."""
    rows, size = [], 0
    for item, words in benchmark.select(F.col(id_column).cast("long"), text).toLocalIterator():
        size += len((words or "").split())
        rows.append((item, words))
        if size >= block_words:
            yield rows
            rows, size = [], 0
    yield rows


def find_test_items(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                    block_words: int = BLOCK_WORDS, keep_text: bool = False) -> DataFrame:
    """Which document words lie in a passage shared with a test item, and whose.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. A
    passage is ``window`` consecutive item words; an item of fewer words is one passage.
    Returns ``doc_id, n_words, n_hit, items`` per document row, ``items`` being the sorted
    ids of the items found, and with ``keep_text`` also ``text``. The id may be of any type. Null and empty texts have no words; items without words match
    nothing; hits of an item without an id count in ``n_hit`` alone. Repeated document rows
    are answered one by one; other columns are not read.
    """
    spark = documents.sparkSession
    ship_library(spark)
    out = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast("binary").alias("marks"),
                           F.lit(None).cast("array<long>").alias("items"))
    found = T.StructType([out.schema["doc_id"]]).add("n_words", "long").add("n_hit", "long").add("items", T.ArrayType(T.LongType()))
    blocks = [spark.sparkContext.broadcast(([item for item, _ in rows], index(rows, window)))
              for rows in _blocks_of(benchmark, item_id, item_text, block_words)]
    for i, block in enumerate(blocks):
        more = keep_text or i < len(blocks) - 1
        schema = T.StructType(list(found))
        out = out.mapInArrow(_search(block, more), schema.add("text", "string").add("marks", "binary") if more else schema)
    return out.drop("marks")
