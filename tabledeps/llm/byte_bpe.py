"""Byte-level BPE ids of whole texts, from a file of BPE ranks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space by the Unicode property, as the split pattern sees it.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class ByteBpe:
    """Encodes texts; strings of special tokens in them are ordinary text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        name = os.path.basename(path)
        self._words = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding(name, pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._words.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return self._encode_by_spaces(text)

    def _encode_by_spaces(self, text: str) -> np.ndarray:
        """The split pattern can't match very long white space, so cut that out first, all but a last one before a word."""
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            parts.append(self._words.encode_to_numpy(text[at : space.start()], disallowed_special=()))
            parts.append(self._whole.encode_to_numpy(text[space.start() : end], disallowed_special=()))
            at = end
        return np.concatenate([*parts, self._words.encode_to_numpy(text[at:], disallowed_special=())])


@lru_cache(maxsize=2)
def load(path: str | None = None) -> ByteBpe:
    """The encoder of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return ByteBpe(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
