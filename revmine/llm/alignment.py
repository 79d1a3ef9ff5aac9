"""Alignment of two tokenizers: which ids of one stand for which ids of the other.

Equal texts are met first: texts are shuffled whole, so that each distinct one is tokenized and
aligned once, and counts for as many documents as hold it. Places where tokens of both
tokenizers end cut a text into groups, and all pairs of ids within a group are linked. Measures
of distinct texts are joined to their documents by a digest of the text.

Both tokenizers treat the stretches between spaces alike wherever they stand, so a worker
remembers how it aligned each distinct stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.llm.byte_bpe import byte_bpe, certain_splits
from revmine.llm.text import most_common, ranges, slices, span_codes, utf8
from revmine.session import ship_library, work_path

# Stretches that a worker remembers before it starts anew, and pairs whose counts are sent to all tasks.
STRETCHES_KEPT = 400_000
PAIRS_SENT = 1 << 20
# A pair of ids is one number: the first id times 2 to this power, and the second.
ID_BITS = 24
_ID = (1 << ID_BITS) - 1
_SLICE_BYTES = 1 << 20
_FLUSH = 1 << 20
# Texts whose pairs are handled at once.
_TEXTS = 500
_SPACE = np.arange(256) == 0x20


def piece_bytes(model) -> list[bytes]:
    """The bytes that each id of a sentencepiece model stands for."""
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


class Aligner:
    """Aligns stretches of text under both tokenizers, each distinct one once as long as it is kept."""

    def __init__(self, first: str, second: bytes):
        import sentencepiece
        self.first, self.second = byte_bpe(first), sentencepiece.SentencePieceProcessor(model_proto=second)
        self.second_pieces = piece_bytes(self.second)
        self.sizes = [np.array([len(p) for p in pieces]) for pieces in (self.first.pieces, self.second_pieces)]
        # A piece with a space after other characters could reach over the end of a stretch.
        self.parted = not any(b" " in p.lstrip(b" ") for p in self.second_pieces)
        self._clear()

    def _clear(self) -> None:
        self.codes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # For each stretch: ids of both, groups, links, whether the bytes agree, and where its links begin.
        self.facts = np.zeros((6, 0), np.int32)
        self.links, self.groups = np.zeros(0, np.int64), []

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each stretch of some texts, and each text's range of them."""
        starts = np.flatnonzero(certain_splits(data, _SPACE)) if self.parted else offsets[:0]
        # A space alone at the end of a text stays with the word before it.
        starts = np.union1d(np.setdiff1d(starts, offsets[1:] - 1), offsets[:-1])
        ends = np.append(starts[1:], len(data))
        codes, where, back = np.unique(span_codes(data, ends - starts), return_index=True, return_inverse=True)
        if len(self.codes) > STRETCHES_KEPT:
            self._clear()
        at = np.searchsorted(self.codes, codes)
        new = self.codes[np.minimum(at, len(self.codes) - 1)] != codes if len(self.codes) else np.ones(len(codes), bool)
        if new.any():
            own = where[new]
            number = len(self.groups) + np.arange(len(own))
            self._align([data[a:b].tobytes() for a, b in zip(starts[own].tolist(), ends[own].tolist())])
            self.codes, self.number = np.insert(self.codes, at[new], codes[new]), np.insert(self.number, at[new], number)
            at = np.searchsorted(self.codes, codes)
        return self.number[at][back], np.searchsorted(starts, offsets)

    def _align(self, stretches: list[bytes]) -> None:
        texts = [s.decode("utf-8", "replace") for s in stretches]
        first = [self.first.encode_ordinary(t) for t in texts]
        # The second tokenizer adds the space that every stretch begins with.
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        good = np.array([b"".join([self.first.pieces[i] for i in x]) == s == b"".join([self.second_pieces[i] for i in y])
                         for s, x, y in zip(stretches, first, second)])
        keep = np.flatnonzero(good)
        facts = np.zeros((6, len(good)), np.int64)
        facts[4], facts[5] = good, len(self.links)
        groups = [b""] * len(good)
        if len(keep):
            ids = [np.fromiter((i for k in keep.tolist() for i in side[k]), np.int64) for side in (first, second)]
            ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
            common = np.intersect1d(*ends, assume_unique=True)
            # The first token of each group, and of the one after the last.
            cuts = [np.append(0, np.searchsorted(end, common) + 1) for end in ends]
            many = np.diff(cuts[1])[np.searchsorted(common, ends[0])]
            links = (np.repeat(ids[0], many) << ID_BITS) | ids[1][ranges(np.repeat(cuts[1][:-1], np.diff(cuts[0])), many)]
            stops = np.searchsorted(common, np.cumsum([len(stretches[k]) for k in keep.tolist()])) + 1
            bounds = np.append(0, stops)
            for row, at in ((0, cuts[0]), (1, cuts[1]), (2, np.arange(len(common) + 1)), (3, np.append(0, np.cumsum(many))[cuts[0]])):
                facts[row, keep] = np.diff(at[bounds])
            facts[5] += np.cumsum(facts[3]) - facts[3]
            self.links = np.concatenate([self.links, links])
            names = [list(map(str, own.tolist())) for own in ids]
            a, b = (cut.tolist() for cut in cuts)
            each = [f"{','.join(names[0][a[g]:a[g + 1]])}|{','.join(names[1][b[g]:b[g + 1]])}" for g in range(len(common))]
            for k, start, stop in zip(keep.tolist(), bounds.tolist(), stops.tolist()):
                groups[k] = ";".join(each[start:stop]).encode()
        self.facts = np.concatenate([self.facts, facts.astype(np.int32)], axis=1)
        self.groups += groups


_aligners: dict[str, Aligner] = {}


def _aligner(first: str, second: bytes) -> Aligner:
    """One for all tasks that a worker runs: later tasks find most stretches aligned."""
    key = hashlib.sha256(first.encode() + second).hexdigest()
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(first, second)
    return _aligners[key]


def _align(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in slices(batches, "text", _SLICE_BYTES):
            text = batch.column("text").cast(pa.large_string())
            blank = pa.scalar("", pa.large_string())
            own, bounds = aligner.stretches(*utf8(pc.binary_join_element_wise(blank, text, pa.scalar(" ", pa.large_string()))))
            facts = aligner.facts[:, own].astype(np.int64)
            good = np.minimum.reduceat(facts[4], bounds[:-1])
            sums = np.add.reduceat(facts[:4], bounds[:-1], axis=1) * good
            links = aligner.links[ranges(facts[5], facts[3])]
            row = np.repeat(np.repeat(np.arange(len(good)), np.diff(bounds)), facts[3])
            # One number for text and pair, so that one sort finds each text's distinct pairs.
            here = good[row] == 1
            ids, at = np.unique(links[here], return_inverse=True)
            found, times = np.unique(row[here] * max(1, len(ids)) + at, return_counts=True)
            row, pair = found // max(1, len(ids)), ids[found % max(1, len(ids))] if len(ids) else found
            pairs = np.append(0, np.cumsum(np.bincount(row, minlength=len(good)))).astype(np.int32)
            own = own.tolist()
            digest = [hashlib.sha256(b";".join([aligner.groups[k] for k in own[a:b]])).hexdigest() if ok else ""
                      for a, b, ok in zip(bounds.tolist(), bounds[1:].tolist(), good.tolist())]
            lists = {name: pa.ListArray.from_arrays(pairs, pa.array(values.astype(np.int32)))
                     for name, values in (("a", pair >> ID_BITS), ("b", pair & _ID), ("times", times))}
            yield pa.RecordBatch.from_pydict({"text_key": batch.column("text_key"), "copies": batch.column("copies")}
                                             | {n: pa.array(v) for n, v in zip(("n_a", "n_b", "n_groups", "n_links"), sums)}
                                             | {"groups_sha256": pa.array(digest, pa.string())} | lists)
    return run


def text_key(text: str) -> F.Column:
    """What tells distinct texts apart; null for null and empty texts."""
    return F.when(F.length(text) > 0, F.unhex(F.md5(F.col(text).cast("binary"))))


def align_texts(texts: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Each distinct ``text`` of a table, aligned once; null and empty texts have no row.

    ``first_file`` is a byte-level BPE vocabulary of the ``tokenizers`` library, ``second_file``
    a ``sentencepiece`` model; both are read where the job is started. The first one gets the
    text led by a space, which the second one adds itself. Returns ``text_key``, the number of
    ``copies``, ``n_a`` and ``n_b`` ids, ``n_groups`` and ``n_links``, the digest of the groups, and
    distinct linked pairs as arrays ``a``, ``b`` and ``times``. Where a tokenizer doesn't give the
    text back, there are no ids. The result is stored in the shared work folder.
    """
    spark = texts.sparkSession
    ship_library(spark)
    with open(first_file, encoding="utf-8") as f, open(second_file, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))
    path = work_path(spark, "aligned-texts")
    (texts.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
     .select(text_key("text").alias("text_key"), "copies", "text")
     .mapInArrow(_align(files), "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                 "groups_sha256 string, a array<int>, b array<int>, times array<int>").write.parquet(path))
    return spark.read.parquet(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, some hundred at a time; a worker that aligned texts before forgets them."""
    _aligners.clear()
    for batch in batches:
        for a in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(a, _TEXTS)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All distinct pairs of some texts as numbers, and the row of each."""
    a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in "ab")
    return (a << ID_BITS) | b, np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("a")).to_numpy())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within a task: how many documents hold each pair."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        codes, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in held]), len(codes)).astype(np.int64)
        return pa.RecordBatch.from_pydict({"code": pa.array(codes), "count": pa.array(n)})

    for batch in _parts(batches):
        code, row = _pairs(batch)
        held.append((code, batch.column("copies").to_numpy()[row]))
        size += len(code)
        if size > _FLUSH:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count``: how many documents hold each pair of ids linked; stored in the shared work folder."""
    path = work_path(aligned.sparkSession, "pair-counts")
    (aligned.select("copies", "a", "b").mapInArrow(_count, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))
     .select("code", F.shiftright("code", ID_BITS).cast("int").alias("a"), F.col("code").bitwiseAND(_ID).cast("int").alias("b"), "count")
     .write.parquet(path))
    return aligned.sparkSession.read.parquet(path)


def _measure(sent):
    """Sums over links whose pairs' counts are at hand; the other pairs are left ``open``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, counts), highest = sent.value
        for batch in _parts(batches):
            code, row = _pairs(batch)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(codes, code.view(np.uint64)), max(0, len(codes) - 1))
            here = codes[at] == code.view(np.uint64) if len(codes) else np.zeros(len(code), bool)
            count = np.where(here, counts[at], 0) if len(codes) else np.zeros(len(code), np.int64)
            best = here & (count == highest[code >> ID_BITS])
            total = lambda x: pa.array(np.append(0, np.cumsum(x))[np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows)))])
            sums = {name: pc.subtract(t.slice(1), t.slice(0, len(t) - 1)) for name, t in
                    (("n_best", total(times * best)), ("count_sum", total(times * count)))}
            bounds = np.append(0, np.cumsum(np.bincount(row[~here], minlength=batch.num_rows))).astype(np.int32)
            open_ = {name: pa.ListArray.from_arrays(bounds, pa.array(x[~here])) for name, x in (("open", code), ("open_times", times))}
            yield pa.RecordBatch.from_pydict({"text_key": batch.column("text_key")} | sums | open_)
    return run


def measure_texts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``text_key, n_best, count_sum`` of aligned texts.

    ``n_best`` counts links whose pair is in as many documents as any pair of its first id;
    ``count_sum`` adds up the pairs' counts over all links. Counts of the ``PAIRS_SENT`` most
    frequent pairs are sent to the tasks, the others are joined.
    """
    spark = aligned.sparkSession
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    # One number for each id of the vocabulary.
    rows = highest.toArrow()
    table = np.zeros(1 + (pc.max(rows.column("a")).as_py() or 0), np.int64)
    table[rows.column("a").to_numpy()] = rows.column("highest").to_numpy()
    sent = spark.sparkContext.broadcast((most_common(counts, PAIRS_SENT), table))
    path = work_path(spark, "measured-texts")
    (aligned.select("text_key", "a", "b", "times").mapInArrow(
        _measure(sent), "text_key binary, n_best long, count_sum long, open array<long>, open_times array<long>").write.parquet(path))
    rows = spark.read.parquet(path)
    rare = (rows.where(F.size("open") > 0).select("text_key", F.explode(F.arrays_zip("open", "open_times")).alias("x"))
            .select("text_key", F.col("x.open").alias("code"), F.col("x.open_times").alias("times"))
            .join(counts, "code").join(F.broadcast(highest), "a").groupBy("text_key")
            .agg(F.sum(F.when(F.col("count") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("count")).alias("more")))
    return rows.join(rare, "text_key", "left").select(
        "text_key", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def align_documents(documents: DataFrame, first_file: str, second_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. Documents
    without a text, or whose text a tokenizer doesn't give back, have zeros and an empty digest.
    Repeated rows are separate documents; other columns are not read.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    aligned = align_texts(docs.select("text"), first_file, second_file)
    measures = aligned.drop("copies", "a", "b", "times").join(measure_texts(aligned, pair_counts(aligned)), "text_key")
    keys = docs.select("doc_id", text_key("text").alias("text_key"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    columns = ["doc_id", *numbers, "groups_sha256"]
    without = keys.where("text_key is null").select("doc_id", *(F.lit(0).cast("long").alias(c) for c in numbers), F.lit("").alias("groups_sha256"))
    return keys.where("text_key is not null").join(measures, "text_key").select(columns).union(without)
