"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector is the elementwise product
of its letters' vectors, each rotated by its place; a text's profile is the sum over its
n-grams. Profiles of one language add up to its prototype, so prototypes are summed within
tasks and then across them, over all learning texts. The mean of the prototypes, which holds
what the languages share, is taken off before texts are compared with them by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.text import mix, slices
from revmine.session import ship_library

DIMENSIONS = 1024
GRAM = 3
UNDETERMINED = "und"
# Letters lie below this code point.
_POINTS = 0x32400


def _letters_table() -> np.ndarray:
    """For each code point the lower-case letter that stands for it, or 0 for no letter."""
    return np.array([ord(chr(p).lower()[0]) if chr(p).isalpha() else 0 for p in range(_POINTS)], np.int32)


class Profiler:
    """Turns texts into profiles."""

    def __init__(self, dimensions: int = DIMENSIONS, gram: int = GRAM):
        self.dimensions, self.gram = dimensions, gram
        self.letters = _letters_table()

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """The +1/-1 vectors of letters, drawn from their code points alone."""
        words = mix(letters[:, None].astype(np.uint64) * np.uint64(1 << 20) + np.arange(self.dimensions // 64, dtype=np.uint64))
        return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1

    def gram_vectors(self, grams: np.ndarray) -> np.ndarray:
        """Bind each n-gram's letters, every letter rotated by its place."""
        letters, at = np.unique(grams, return_inverse=True)
        vectors, at = self.letter_vectors(letters), at.reshape(grams.shape)
        out = vectors[at[:, 0]]
        for k in range(1, self.gram):
            out *= np.roll(vectors, k, axis=1)[at[:, k]]
        return out

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """N-grams of texts: ``(text, gram, count)`` sorted by text, the grams, and whether
        each text has a letter. Everything that is not a letter counts as one space."""
        # A zero character ends each text, so those within texts are turned into spaces.
        joined = "".join((x or "").replace("\0", " ") + "\0" for x in texts.to_pylist())
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        text = np.cumsum(points == 0)
        letters = np.where(points < len(self.letters), self.letters[np.minimum(points, len(self.letters) - 1)], 0)
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (text[1:] != text[:-1])
        letters, text = letters[keep], text[keep] - (points[keep] == 0)
        lettered = np.zeros(len(texts), bool)
        lettered[text[letters > 0]] = True
        code = np.zeros(max(0, len(letters) - self.gram + 1), np.int64)
        for k in range(self.gram):
            code = code << 21 | letters[k:len(code) + k]
        same = text[:len(code)] == text[self.gram - 1:]
        grams, at = np.unique(code[same], return_inverse=True)
        pair, count = np.unique(text[:len(code)][same] * max(1, len(grams)) + at, return_counts=True)
        shifts = 21 * np.arange(self.gram - 1, -1, -1)
        return (pair // max(1, len(grams)), pair % max(1, len(grams)), count.astype(np.float32),
                grams[:, None] >> shifts & (1 << 21) - 1, lettered)

    def profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One profile for each text, and whether it has a letter."""
        text, gram, count, grams, lettered = self.count(texts)
        vectors = self.gram_vectors(grams)
        out = np.zeros((len(texts), self.dimensions), np.float32)
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        for i in range(len(texts)):
            own = slice(cuts[i], cuts[i + 1])
            out[i] = count[own] @ vectors[gram[own]]
        return out, lettered


def _sums(dimensions: int, gram: int):
    """Within a task, the summed profile of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(dimensions, gram), {}
        for batch in slices(batches, "text"):
            lang, code = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            text, gram_at, count, grams, _ = profiler.count(batch.column("text"))
            totals = np.zeros((len(lang), len(grams)), np.float32)
            np.add.at(totals, (code[text], gram_at), count)
            for name, profile in zip(lang.tolist(), totals @ profiler.gram_vectors(grams)):
                sums[name] = sums.get(name, 0) + profile.astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(np.repeat(list(sums), dimensions).tolist(), pa.string()),
            "place": pa.array(np.tile(np.arange(dimensions), len(sums)), pa.int32()),
            "value": pa.array(np.concatenate(list(sums.values())) if sums else [], pa.float64())})
    return run


def learn(texts: DataFrame, dimensions: int = DIMENSIONS, gram: int = GRAM) -> tuple[list[str], np.ndarray]:
    """Language names and unit prototypes from all rows of ``text, lang`` (nulls left out).

    The driver receives one vector for each language.
    """
    ship_library(texts.sparkSession)
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    rows = (known.mapInArrow(_sums(dimensions, gram), "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", F.col("v.value").alias("v")).orderBy("lang").collect())
    names = [r["lang"] for r in rows]
    vectors = np.array([r["v"] for r in rows], np.float64).reshape(len(rows), dimensions)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return names, vectors


def _predict(model, dimensions: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, prototypes = model.value
        profiler = Profiler(dimensions, gram)
        shared = prototypes.mean(axis=0) if len(names) > 1 else np.zeros(dimensions)
        own = prototypes - shared
        own = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)).astype(np.float32)
        for batch in slices(batches, "text"):
            profiles, lettered = profiler.profiles(batch.column("text"))
            profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
            profiles -= shared.astype(np.float32)
            cosine = profiles @ own.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
            best = cosine.argmax(axis=1) if names else np.zeros(len(cosine), int)
            score = np.where(lettered, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0) if names else np.zeros(len(best))
            lang = [names[b] if names and x else UNDETERMINED for b, x in zip(best.tolist(), lettered.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score, pa.float64())})
    return run


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray], gram: int = GRAM) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row of ``doc_id, held_out, text``.

    ``score`` is the cosine with the chosen prototype, 0 at least. Texts that are null or
    have no letter, and all texts if no language was learned, get ``und`` and score 0.
    Ties go to the first language by name.
    """
    spark = documents.sparkSession
    ship_library(spark)
    docs = documents.select("doc_id", "held_out", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_predict(spark.sparkContext.broadcast(model), model[1].shape[1], gram),
                           f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
