"""Periodic runs: stretches of text in which a few words repeat over and over.

The words from each place to the end of its text are a suffix.  Neighbours in
the sorted order of suffixes share their longest common prefixes (LCP).  As in
Kruskal's algorithm, classes of suffixes are united by decreasing LCP, each with
its places in order.  Two places that become neighbours in a class, and lie no
further apart than their LCP, are the start of a run with that distance as its
smallest period: a place between them would belong to the class already.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import NOT_SPACE, spans, text_blocks

_RESULT = ("n_words bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
           "runs_sha256 string, collapsed_sha256 string, runs array<struct<start: bigint, length: bigint, period: bigint>>")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def word_numbers(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for every word, equal for equal words; ``letters`` are the words without gaps."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy()


def suffix_order(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All places, sorted by text and then by the words from there to the text's end.

    Places are sorted by their first word, then by twice as many words each
    time; only those that are still tied go on.
    """
    n = len(words)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    key = np.repeat(np.arange(len(counts)), counts) * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    slots, tied, key = np.arange(n), order, key[order]
    rank = np.empty(n, np.int64)
    reach = 1
    while len(slots):
        opens = np.append(True, key[1:] != key[:-1])
        rank[tied] = slots[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        open_after = np.append(opens[1:], True)
        several = ~(opens & open_after)
        slots, tied = slots[several], tied[several]
        after = tied + reach
        key = rank[tied] * (n + 1) + np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        moved = np.argsort(key, kind="stable")
        tied, key = tied[moved], key[moved]
        order[slots] = tied
        reach *= 2
    return order


def neighbour_prefixes(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring suffixes of one text that share at least ``least`` words, and how many they share."""
    order = suffix_order(words, first)
    a, b = order[:-1], order[1:]
    end = np.repeat(first[1:], np.diff(first))
    near = (end[a] == end[b]) & (np.maximum(a, b) + least <= end[a])
    a, b = a[near], b[near]
    for i in range(least):
        same = words[a + i] == words[b + i]
        a, b = a[same], b[same]
    at = np.argsort(b)
    a, b = a[at], b[at]
    # From one place to the next a suffix loses one word of what it shares.
    shared, numbers = np.empty(len(b), np.int64), memoryview(np.ascontiguousarray(words))
    length, last = least, -2
    for i, (p, q, room) in enumerate(zip(a.tolist(), b.tolist(), (end[b] - np.maximum(a, b)).tolist())):
        length = max(length - 1, least) if q == last + 1 else least
        while length < room and numbers[p + length] == numbers[q + length]:
            length += 1
        shared[i], last = length, q
    return a, b, shared


def run_seeds(a: np.ndarray, b: np.ndarray, shared: np.ndarray, repeats: int) -> np.ndarray:
    """``(place, distance, shared)`` of new neighbours whose distance fits into what they share ``repeats`` - 1 times."""
    classes: dict[int, list[int]] = {}
    seeds: list[tuple[int, int, int]] = []
    by_length = np.argsort(-shared, kind="stable")
    for p, q, length in zip(a[by_length].tolist(), b[by_length].tolist(), shared[by_length].tolist()):
        large, small = classes.get(p) or [p], classes.get(q) or [q]
        if len(large) < len(small):
            large, small = small, large
        reach = length // (repeats - 1)
        before = -1
        for place, following in pairwise([*small, 1 << 62]):
            at = bisect(large, place)
            if at and large[at - 1] != before and place - large[at - 1] <= reach:
                seeds.append((large[at - 1], place - large[at - 1], length))
            if at < len(large) and large[at] < following and large[at] - place <= reach:
                seeds.append((place, large[at] - place, length))
            large.insert(at, place)
            classes[place] = large
            before = place
        if len(large) == len(small) + 1:
            classes[large[0]] = classes[large[-1]] = large
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, first: np.ndarray, least_words: int = 6, repeats: int = 4) -> np.ndarray:
    """``(start, length, period)`` of all runs of a block of texts, by start and then period.

    ``words`` are numbers, ``first`` the first word of each text.  A run has at
    least ``least_words`` words and ``repeats`` periods, and no neighbouring
    word extends it.
    """
    least = min(max(least_words - q, (repeats - 1) * q) for q in range(1, least_words + 1))
    start, period, shared = run_seeds(*neighbour_prefixes(words, first, least), repeats).T
    length = shared + period
    opens = np.isin(start, first) | (words[start - 1] != words[start - 1 + period])
    runs = np.column_stack([start, length, period])[opens & (length >= least_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_texts(letters: np.ndarray, sizes: np.ndarray, kept: np.ndarray, first: np.ndarray) -> list[bytes]:
    """The kept words of every text, joined by one space."""
    room = np.where(kept, sizes + 1, 0)
    ends = np.cumsum(room)
    out = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    blank = np.zeros(len(out), bool)
    blank[ends[kept] - 1] = True
    out[~blank] = letters[np.repeat(kept, sizes)]
    cuts = np.concatenate([[0], ends])[first].tolist()
    whole = memoryview(out)
    return [whole[a:max(b - 1, a)] for a, b in pairwise(cuts)]


def collapse_runs(docs: DataFrame, least_words: int = 6, repeats: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every row's text, and a digest of the text with one period left of each.

    ``n_runs`` and ``runs`` tell them all; ``start``, ``length``, ``period`` and
    ``exponent_milli`` are those of the run with the most periods (the earliest,
    then the shortest period, on ties), null without runs.  Null, empty and
    blank texts have no words and no runs.  Every row is judged by itself, so
    repeated rows and null ids give repeated results.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", *(field.split()[0] for field in _RESULT.split(", ")[:9])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            inside = NOT_SPACE[data]
            starts, ends, first = spans(inside, bounds)
            letters, sizes = data[inside], ends - starts
            found = find_runs(word_numbers(letters, sizes), first, least_words, repeats)
            start, length, period = found.T
            covered = np.zeros(len(sizes) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            kept = np.cumsum(covered)[:-1] == 0

            cuts = np.searchsorted(start, first)
            local = found - np.column_stack([first[np.searchsorted(first, start, side="right") - 1], *np.zeros((2, len(start)), np.int64)])
            best, listed = [], []
            for a, b in pairwise(cuts.tolist()):
                own = local[a:b].tolist()
                top = None
                for x in own:
                    if top is None or x[1] * top[2] > top[1] * x[2]:
                        top = x
                best.append((*top, 1000 * top[1] // top[2]) if top else (None,) * 4)
                listed.append(hashlib.sha256("".join("%d,%d,%d\n" % tuple(x) for x in own).encode()).hexdigest())
            parts = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(local.T)], ["start", "length", "period"])
            texts = _kept_texts(letters, sizes, kept, first)
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(cuts)), *(pa.array(c, pa.int64()) for c in zip(*best)),
                 pa.array(listed), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts).cast(_RUNS)], names)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, {_RESULT}")
