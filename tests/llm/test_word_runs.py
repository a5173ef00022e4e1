"""Periodic runs against every stretch and period tried one by one."""

import hashlib
import random
import re

import numpy as np
import pytest

from heliocast.llm import word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, least_words=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rnd):
    words = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.randint(0, 50))]
    if len(words) > 3 and rnd.random() < 0.6:
        at, period = rnd.randrange(len(words)), rnd.randint(1, 6)
        words = words[:at] + (words[at:at + period] * 50)[:len(words) - at]
    return words


@pytest.mark.parametrize("least_words,repeats", [(6, 4), (3, 2), (9, 3)])
def test_runs_of_blocks_match_all_periods(least_words, repeats):
    rnd = random.Random(repeats)
    for _ in range(300):
        texts = [made_up_words(rnd) for _ in range(rnd.randint(1, 5))]
        first = np.cumsum([0, *map(len, texts)])
        numbers = np.array([ord(w) for t in texts for w in t], np.int32)
        want = [(a + at, length, q) for a, t in zip(first.tolist(), texts) for at, length, q in all_runs(t, least_words, repeats)]
        assert [tuple(x) for x in word_runs.find_runs(numbers, first, least_words, repeats).tolist()] == want


def test_collapsed_texts(docs):
    rnd = random.Random(8)
    texts = [None, "", " \n\t", "é", "go " * 9, "go\x0bgo " * 9 + "on", "a b c d " * 500, "ab ab ab ab ab", "x " * 6 + "y " * 6,
             *(" ".join(made_up_words(rnd)) for _ in range(60))]
    got = {r.doc_id: r for r in word_runs.collapse_runs(docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        row = got[i]
        assert [tuple(x) for x in row.runs] == runs and (row.n_words, row.n_runs) == (len(words), len(runs))
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert word_runs.collapse_runs(docs([])).count() == 0
