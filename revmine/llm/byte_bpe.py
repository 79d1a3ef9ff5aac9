"""Byte-level BPE vocabularies, and places where no token can reach across.

A vocabulary file of the ``tokenizers`` library is read into a ``tiktoken`` encoding, which
gives the same ids several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# The word pattern of byte-level tokenizers that carry none of their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary file stands for: visible ones for themselves,
    the others, in order, for the letters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """``encode`` (special tokens' strings give special ids) and ``encode_ordinary`` (plain text).

    ``pieces`` holds each id's bytes. Only plain byte-level vocabularies are accepted, whose ids
    follow the order of merges and whose special tokens hold no white space.
    """

    def __init__(self, tokenizer: str):
        import tiktoken
        spec = json.loads(tokenizer)
        model, before = spec["model"], spec["pre_tokenizer"]
        letters = _letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        plain = (model["type"] == "BPE" and before["type"] == "ByteLevel" and not before["add_prefix_space"] and not spec["normalizer"]
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"]) for t in spec["added_tokens"]))
        if not plain or order != sorted(order):
            raise ValueError("not a plain byte-level BPE vocabulary with ids in the order of merges")
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.pieces[i] = piece

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_ordinary(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)


@lru_cache(maxsize=2)
def byte_bpe(tokenizer: str) -> ByteBpe:
    """The vocabulary given as the text of its file; read once by each worker."""
    return ByteBpe(tokenizer)


def certain_splits(data: np.ndarray, spaces: np.ndarray = _SPACES) -> np.ndarray:
    """Whether a word of ``PATTERN`` begins at each byte of UTF-8 text, whatever lies around.

    That holds for ASCII white space after a character that isn't white space, as a word holds
    white space only at its beginning. Characters that might be wide white space don't count.
    """
    visible = (data > 0x20) & (data < 0x7F)
    lead = np.zeros_like(data)
    lead[1:] = data[:-1]
    visible |= (data >= 0x80) & (data < 0xC0) & (lead > 0xC2) & (lead < 0xE0)
    out = np.zeros(len(data), bool)
    out[1:] = visible[:-1] & spaces[data[1:]]
    return out
