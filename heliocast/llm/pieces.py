"""Cutting texts into the pieces that byte-level BPE encodes one by one.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
found from the classes of neighbouring characters in all texts of a block at once.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
# White space by Unicode's property of that name.
_WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    # A category is two letters, of which the first one counts.
    names = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    groups = np.frombuffer(names.encode(), np.uint8)[::2]
    table = np.full(len(groups), OTHER, np.uint8)
    table[groups == ord("L")], table[groups == ord("N")] = LETTER, NUMBER
    table[list(_WHITE_SPACE)] = SPACE
    return table


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters of UTF-8 bytes, with the texts' bounds counted in characters."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if len(codes) == len(data):
        return codes, bounds
    leads = (data & 0xC0) != 0x80
    counts = [np.count_nonzero(leads[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return codes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of all texts start; each ends where the next one starts, or the characters end."""
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kind = _classes()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[bounds] = True
    spaces = kind == SPACE
    same = np.zeros(n, bool)
    same[1:] = kind[1:] == kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = codes[:-1] == 0x20
    before_word = np.zeros(n, bool)
    before_word[:-1] = ~spaces[1:]
    before_word &= ~text_start[1:]
    # The last of several spaces starts a piece if a word follows, and a blank takes that word along.
    starts = np.where(spaces, ~same | before_word, ~same & ~after_blank) | text_start[:-1]

    quotes = np.flatnonzero((codes == ord("'")) & starts)
    for ending in _ENDINGS:
        at = quotes[quotes + len(ending) < n]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~text_start[at + i]]
        for i in range(1, len(ending) + 1):
            starts[at + i] = False
        after = at + len(ending) + 1
        starts[after[after < n]] = True
    return np.flatnonzero(starts)
