"""Alignment of two tokenizers: equal to a plain version over whole texts, with and without joins."""

import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from revmine.llm import alignment
from revmine.llm.byte_bpe import _letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def texts():
    """Made-up texts: words, white space, other scripts, marks that don't come back, strings of special tokens."""
    rng = random.Random(4)
    parts = ["the", " and", " unlikely", " ", "   ", "\n", "\t", " é", "ß", " 日本語", "🙂", "<|endoftext|>", " <s>", "123", "...", " 'tis", " "]
    out = [None, "", " ", "x", "▁ mark", "a\x00b", "word " * 400, "日本" * 300]
    out += ["".join(rng.choice(parts) for _ in range(n)) for n in (2, 5, 9, 30, 200, 900) for _ in range(4)]
    return out + out[3:6] + out[-2:]


def expected(rows):
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters, piece = _letters(), alignment.piece_bytes(second)
    held, found = collections.Counter(), {}
    for i, text in enumerate(rows):
        whole = " " + (text or "")
        a, b = first.encode(whole, add_special_tokens=False).ids, second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
        b_bytes = [piece[x] for x in b]
        if not text or b"".join(a_bytes) != whole.encode() or b"".join(b_bytes) != whole.encode():
            found[i] = None
            continue
        groups, left, right, at = [], [[], 0], [[], 0], [0, 0]
        while at[0] < len(a) or at[1] < len(b):
            if left[1] <= right[1]:
                left[0].append(a[at[0]])
                left[1] += len(a_bytes[at[0]])
                at[0] += 1
            else:
                right[0].append(b[at[1]])
                right[1] += len(b_bytes[at[1]])
                at[1] += 1
            if left[1] == right[1]:
                groups.append((left[0], right[0]))
                left[0], right[0] = [], []
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        found[i] = len(a), len(b), groups, links
    best = collections.defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = {}
    for i, own in found.items():
        if own is None:
            out[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = own
        shown = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out[i] = (n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                  hashlib.sha256(shown.encode()).hexdigest())
    return out


def test_equal_to_a_plain_version(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id long, text string, copies int")
    want = expected(rows)
    assert sum(v[0] > 0 for v in want.values()) > 20
    for sent in (alignment.PAIRS_SENT, 40):
        monkeypatch.setattr(alignment, "PAIRS_SENT", sent)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, FIRST, SECOND).collect()}
        assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, FIRST, SECOND).count() == 0
