"""Boolean trigram queries of regular expressions, and an index of texts to run them on.

A query is a list of clauses that must all hold.  A clause is a set of strings of
which a match has at least one, and a string needs all its trigrams.  Letters
are compared in lower case, so one index serves patterns of either case.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np

from heliocast.llm.arrow_text import lower_ascii

Query = list[frozenset[str]]
# More alternatives than this end a string and begin the next one.
MOST_STRINGS = 64


def _strings(code: int, value: object) -> set[str] | None:
    """All strings that one element of a pattern matches, or None if there are too many."""
    if code is op.LITERAL:
        return {chr(value)}
    if code is op.IN and all(kind is op.LITERAL for kind, _ in value):
        return {chr(char) for _, char in value}
    if code is op.SUBPATTERN:
        return _joined(value[3])
    if code is op.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        once = _joined(value[2])
        if once is None:
            return None
        found, power = set(), {""}
        for times in range(value[1] + 1):
            found |= power if times >= value[0] else set()
            power = {a + b for a in power for b in once}
            if len(power) > MOST_STRINGS:
                return None
        return found
    return {""} if code is op.AT else None


def _joined(pattern: object) -> set[str] | None:
    found = {""}
    for code, value in pattern:
        more = _strings(code, value)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Clauses that every match of ``pattern`` fulfils; none if it has no mandatory trigram."""
    clauses: Query = []

    def close(strings: set[str]) -> None:
        folded = frozenset(s.lower() for s in strings)
        if all(len(s) >= 3 and s.isascii() for s in folded):
            clauses.append(folded)

    found = {""}
    for code, value in _parser.parse(pattern):
        more = _strings(code, value)
        if more is not None and len(found) * len(more) <= MOST_STRINGS:
            found = {a + b for a in found for b in more}
            continue
        close(found)
        found = more or {""}
        if more is None and code in (op.SUBPATTERN, op.MAX_REPEAT, op.MIN_REPEAT):
            inner, least = (value[3], 1) if code is op.SUBPATTERN else (value[2], value[0])
            first = _joined(list(inner)[:1]) if least else None
            close(first or {""})
    close(found)
    return clauses


def _grams(text: str) -> list[int]:
    data = text.encode()
    return [data[i] | data[i + 1] << 8 | data[i + 2] << 16 for i in range(len(data) - 2)]


class TrigramIndex:
    """Which texts of a block hold which of the trigrams that some queries ask for."""

    def __init__(self, queries: list[Query]) -> None:
        self.grams = np.unique([g for q in queries for clause in q for s in clause for g in _grams(s)]).astype(np.uint32)
        self.slots = np.zeros(1 << 16, bool)
        self.slots[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)

    def postings(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row of flags per trigram, one column per text."""
        found = np.zeros((len(self.grams), len(bounds) - 1), bool)
        if len(data) < 3 or not len(self.grams):
            return found
        low = lower_ascii(data).astype(np.uint32)
        grams = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
        at = np.flatnonzero(self.slots[self._slot(grams)])
        row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[row] == grams[at]
        found[row[real], np.searchsorted(bounds, at[real], side="right") - 1] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Flags of the texts that may match: all of them for a query without clauses."""
        chosen = np.ones(postings.shape[1], bool)
        for clause in query:
            chosen &= np.any([postings[np.searchsorted(self.grams, _grams(s))].all(axis=0) for s in clause], axis=0)
        return chosen


def compiled(pattern: str) -> re.Pattern[str]:
    """The pattern with letters, digits and case taken as ASCII."""
    return re.compile(pattern, re.ASCII)
