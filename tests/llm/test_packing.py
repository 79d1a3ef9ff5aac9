"""Packing: exact round trip of token ids, full sequences and the tightest-fit rule."""

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revmine.llm import jobs
from revmine.llm.packing import best_fit_decreasing, pack


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


def check(rows, docs, tokenizer, capacity):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for d, t in docs}
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.length == len(part) > 0 and r.ids_crc32 == zlib.crc32(part.tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for spans, total in [*((pieces[d], len(ids[d])) for d in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= capacity
    return sum(r.length for r in rows) / (capacity * len(sequences))


def test_round_trip_of_odd_texts(spark, tokenizer):
    rng = random.Random(3)
    docs = [(1, None), (2, ""), (3, " \n\t "), (4, "It's\x0bno<|endoftext|>w naïve é ΟΔΟΣ 東京"), (5, "x" * 3000)]
    docs += [(i, " ".join(rng.choice(["the", "quick", "brown,", "foxes!", "1234"]) for _ in range(rng.randrange(300)))) for i in range(6, 90)]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, offset int").repartition(4)
    rows = pack(frame, jobs.tokenizer_file(), capacity=64).collect()
    assert check(rows, docs, tokenizer, 64) > 0.9
    assert pack(frame.where("doc_id < 0"), jobs.tokenizer_file()).count() == 0
    assert pack(frame.union(frame), jobs.tokenizer_file(), capacity=64).count() == 2 * len(rows)


def test_job_packs_every_document_with_little_padding(spark, odd, tokenizer):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert check(jobs.packed_documents(spark, odd).collect(), docs, tokenizer, 4096) > 0.97


def test_tightest_open_sequence_is_chosen():
    rng = random.Random(1)
    lengths = sorted((rng.randrange(1, 101) for _ in range(500)), reverse=True)
    sequence, offset = best_fit_decreasing(np.array(lengths), 100)
    room = []
    for n, s, o in zip(lengths, sequence.tolist(), offset.tolist()):
        fits = [r for r in room if r >= n]
        if fits:
            assert room[s] == min(fits) and o == 100 - room[s]
        else:
            assert s == len(room) and o == 0
            room.append(100)
        room[s] -= n
