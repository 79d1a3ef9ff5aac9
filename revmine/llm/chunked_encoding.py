"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash of the last ``REACH`` bytes cuts texts into chunks, so that passages which
documents share are cut alike wherever they stand. A worker encodes a chunk once and
remembers its ids.

A chunk's first and last ids may be wrong, as words and merges can reach over its ends. Each
join is mended by encoding the text around it anew, up to the nearest places on both sides
where a word begins whatever lies around it. From there on the new ids and those of the
chunks agree exactly. If a chunk has no such place, the text that is encoded anew goes on into
the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.llm.byte_bpe import ByteBpe, byte_bpe, certain_splits
from revmine.llm.text import mix, slices, utf8
from revmine.session import ship_library

# Bytes that the rolling hash covers, least length of chunks, and bits of the hash that are 0 at a cut.
REACH = 16
LEAST = 128
_RARITY_BITS = 9
# Bytes of chunks that a worker remembers before it starts anew.
KEPT_BYTES = 64 << 20
_BYTES = mix(np.arange(1, 257))


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts are cut, apart from their ends; UTF-8 text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    A place is a cut if the rolling hash of the bytes before it says so, and neither says so
    nor begins a text within the ``LEAST`` bytes before.
    """
    rolled, width = _BYTES[data], 1
    while width < REACH:
        rolled[width:] += rolled[:-width] << np.uint64(width)
        width *= 2
    at = np.flatnonzero(rolled >> np.uint64(64 - _RARITY_BITS) == 0) + 1
    start = offsets[np.searchsorted(offsets, at, "right") - 1]
    at = np.union1d(at[at - start >= REACH], offsets)
    at = at[np.diff(at, prepend=-LEAST) >= LEAST]
    at = at[~np.isin(at, offsets)]
    return at[(data[at] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes texts by chunks, each distinct one once as long as it is remembered."""

    def __init__(self, vocabulary: ByteBpe, kept_bytes: int = KEPT_BYTES):
        self.vocabulary, self.kept_bytes = vocabulary, kept_bytes
        self.sizes = np.array([len(p) for p in vocabulary.pieces])
        self.known: dict[bytes, np.ndarray] = {}
        self.size = 0

    def _ids(self, text: bytes) -> np.ndarray:
        return self.vocabulary.encode(text.decode("utf-8", "replace"))

    def chunk(self, text: bytes, first: int, last: int) -> np.ndarray:
        """Ids of a chunk between its first and its last certain split."""
        found = self.known.get(text)
        if found is None:
            ids = self._ids(text)
            a, b = np.searchsorted(np.cumsum(self.sizes[ids]), (first, last)) + 1
            found = ids[a:b].copy()
            if self.size > self.kept_bytes:
                self.known, self.size = {}, 0
            self.known[text] = found
            self.size += len(text) + 4 * len(found)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """All ids of each text; UTF-8 text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
        begins = np.union1d(cuts(data, offsets), offsets)[:-1]
        splits = np.append(np.flatnonzero(certain_splits(data)), len(data))
        # The splits of a chunk have the character before them in it, too.
        first = splits[np.searchsorted(splits, begins, "right")].tolist()
        last = splits[np.searchsorted(splits, np.append(begins[1:], len(data))) - 1].tolist()
        bounds, whole = np.searchsorted(begins, offsets).tolist(), data.tobytes()
        begins, offsets = begins.tolist(), offsets.tolist()
        for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            out, open_ = [], start
            for k in range(bounds[i], bounds[i + 1]) if start < stop else ():
                a, b = begins[k], begins[k + 1] if k + 1 < bounds[i + 1] else stop
                if first[k] < b:
                    out += self._ids(whole[open_:first[k]]), self.chunk(whole[a:b], first[k] - a, last[k] - a)
                    open_ = last[k]
            out.append(self._ids(whole[open_:stop]))
            yield np.concatenate(out)


def decode(ids: np.ndarray, pieces: list[bytes]) -> bytes:
    """The text of ids in UTF-8; ill-formed parts become the replacement character."""
    return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace").encode()


_encoders: dict[str, ChunkEncoder] = {}


def _encoded(tokenizer, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(tokenizer.value.encode()).hexdigest()
        if key not in _encoders:
            # One for all tasks that a worker runs: later tasks find chunks of earlier ones.
            _encoders.clear()
            _encoders[key] = ChunkEncoder(byte_bpe(tokenizer.value))
        encoder = _encoders[key]
        for batch in slices(batches, "text"):
            count, digest, back, all_ids = [], [], [], []
            for ids in encoder.encode(*utf8(batch.column("text"))):
                ids = ids.astype("<u4")
                count.append(len(ids))
                digest.append(hashlib.sha256(ids.tobytes()).hexdigest())
                back.append(hashlib.sha256(decode(ids, encoder.vocabulary.pieces)).hexdigest())
                if with_ids:
                    all_ids.append(ids.astype(np.int32))
            out = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(count, pa.int64()), "ids_sha256": pa.array(digest, pa.string()),
                   "decoded_sha256": pa.array(back, pa.string())}
            if with_ids:
                out["ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)
    return run


def encode_texts(documents: DataFrame, tokenizer_file: str, with_ids: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and ``ids`` of each row's whole text.

    ``tokenizer_file`` is a byte-level BPE vocabulary of the ``tokenizers`` library, read where
    the job is started. Strings of special tokens inside texts give their ids. The digests are
    those of the ids as little-endian unsigned 32-bit numbers, and of the text decoded from
    them. Null texts count as empty; repeated rows are encoded one by one; other columns are
    not read; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_encoded(tokenizer, with_ids), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                           + (", ids array<int>" if with_ids else ""))


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """The rows with ``text`` decoded from their ``ids``, which go; null ids give a null text.

    A column called ``text`` is replaced. Ids outside the vocabulary raise an error.
    """
    spark = encoded.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    kept = [f for f in encoded.schema if f.name not in (ids, "text")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_bpe(tokenizer.value).pieces
        for batch in batches:
            texts = [None if x is None else b"".join([pieces[i] for i in x]).decode("utf-8", "replace")
                     for x in batch.column(len(names)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names, "text"])

    return (encoded.select(*(F.col(f"`{c}`") for c in names), F.col(f"`{ids}`"))
            .mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType())])))
