"""Token counts: how many word pieces a greedy longest-match tokenizer makes of each text.

The vocabulary is a trie with failure links. Where a word leaves the trie, the link leads to
the place reached after the longest pieces that are already certain have been taken off; how
many those are is stored with the link. So a word is read once from left to right, in linear
time, and its pieces are counted without being built (Song et al., "Fast WordPiece
Tokenization", 2021). All distinct words of a batch take their steps together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import Words, slices
from revmine.session import ship_library

# Words of more bytes are read one by one, others together.
_LONG = 64
_START, _INNER, _NONE = 0, 1, -1


class Automaton:
    """Counts the pieces of words, given the pieces that start a word and those that go on."""

    def __init__(self, first: Iterable[bytes], inner: Iterable[bytes]):
        edges: dict[int, int] = {}  # node * 256 + byte: node
        piece = [False, False]
        parent, letter = [_NONE, _NONE], [0, 0]
        for root, pieces in ((_START, first), (_INNER, inner)):
            for text in pieces:
                node = root
                for byte in text:
                    key = node * 256 + byte
                    if key not in edges:
                        edges[key] = len(piece)
                        piece.append(False)
                        parent.append(node)
                        letter.append(byte)
                    node = edges[key]
                piece[node] = piece[node] or node > _INNER
        self.edges = edges
        self.link, self.popped = [_NONE] * len(piece), [0] * len(piece)
        depth = [0, 0]
        for node in range(2, len(piece)):
            depth.append(depth[parent[node]] + 1)
        for node in sorted(range(2, len(piece)), key=depth.__getitem__):
            if piece[node]:
                self.link[node], self.popped[node] = _INNER, 1
                continue
            at, count = self.link[parent[node]], self.popped[parent[node]]
            while at != _NONE and at * 256 + letter[node] not in edges:
                count += self.popped[at]
                at = self.link[at]
            if at != _NONE:
                self.link[node], self.popped[node] = edges[at * 256 + letter[node]], count
        keys = np.array(sorted(edges), np.int64)
        self._keys, self._next = keys, np.array([edges[k] for k in keys.tolist()], np.int64)
        self._link, self._popped = np.array(self.link), np.array(self.popped)

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 for a word that the pieces can't make up."""
        node, total = _START, 0
        for byte in word:
            while (follow := self.edges.get(node * 256 + byte, _NONE)) == _NONE:
                total += self.popped[node]
                node = self.link[node]
                if node == _NONE:
                    return 1
            node = follow
        while node != _INNER:
            total += self.popped[node]
            node = self.link[node]
            if node == _NONE:
                return 1
        return total

    def _step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(node), _NONE)
        key = node * 256 + byte
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._next[at], _NONE)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of many words, given as byte spans of ``data``."""
        out = np.zeros(len(starts), np.int64)
        long = ends - starts > _LONG
        for i in np.flatnonzero(long).tolist():
            out[i] = self.count(data[starts[i]:ends[i]].tobytes())
        word = np.flatnonzero(~long)
        node, at = np.full(len(word), _START), starts[word].copy()
        while len(word):
            done = at == ends[word]
            follow = np.full(len(word), _NONE)
            follow[~done] = self._step(node[~done], data[at[~done]])
            go = follow != _NONE
            at += go
            out[word] += np.where(go, 0, self._popped[node])
            node = np.where(go, follow, self._link[node])
            lost = node == _NONE
            out[word[lost]] = 1
            stay = ~lost & ~(done & (node == _INNER))
            word, node, at = word[stay], node[stay], at[stay]
        return out


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_pieces(tokenizer_file: str, word_end: str = "</w>") -> set[bytes]:
    """The pieces of a byte-level ``tokenizers`` JSON file, word-end marks taken off."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    special = {x["content"] for x in content.get("added_tokens", [])}
    letters = byte_letters()
    texts = (x.removesuffix(word_end) for x in content["model"]["vocab"] if x not in special)
    return {bytes(letters[c] for c in x) for x in texts if x}


def _count(automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            _, where, back = np.unique(words.codes, return_index=True, return_inverse=True)
            pieces = automaton.value.counts(words.data, words.starts[where], words.ends[where])[back]
            total = np.concatenate([[0], np.cumsum(pieces)])[words.bounds]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                "n_tokens": pa.array(np.diff(total), pa.int64())})
    return run


def count_tokens(documents: DataFrame, first: Iterable[bytes], inner: Iterable[bytes],
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row.

    Words lie between ASCII white space, A-Z lower-cased. From its start, each word is cut
    into the longest possible piece, one of ``first``, and then again into the longest of
    ``inner``; a word that can't be cut so to its end is one unknown token. Null and empty
    texts have none. Repeated rows are counted one by one; other columns are not read.
    """
    spark = documents.sparkSession
    ship_library(spark)
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_count(spark.sparkContext.broadcast(Automaton(first, inner))),
                           f"doc_id {id_type}, n_words long, n_tokens long")
