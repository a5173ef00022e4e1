"""Words and hashes of whole Arrow text columns, computed a block at a time.

The corpus operators read their texts through ``mapInArrow``.  These helpers
work on the UTF-8 bytes of many texts at once, so a task needs memory for one
block of texts, whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
LONG_SPAN = 256
_BASE, _FACTOR, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_table(members: Iterable[int]) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# Words are runs of anything but space and the controls 9 to 13.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
# Words are runs of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, text bytes and text bounds, about ``size`` bytes of text at a time.

    Text ``i`` of the rows is ``data[bounds[i]:bounds[i + 1]]``; null is empty.
    One text longer than a block makes a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, offsets, values = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                   bounds[first:last + 1] - bounds[first])
            first = last


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True that no text bound cuts, and the runs of each text.

    Text ``i`` has the runs ``first[i]`` to ``first[i + 1]``.
    """
    n = len(inside)
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < n]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> _HALF)
    for _ in range(2):
        h *= _FACTOR
        h ^= h >> _HALF
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, equal for equal bytes wherever they stand.

    Eight bytes of all spans are taken in at a time.  Long spans, of which there
    are few for their bytes, are hashed one by one.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    found = sizes.astype(np.uint64) * _BASE
    at = np.flatnonzero(sizes <= LONG_SPAN)
    done = 0
    while len(at):
        left = np.minimum(sizes[at] - done, 8)
        found[at] = scramble(found[at] ^ (eights[starts[at] + done] & _LOW_BYTES[left]))
        done += 8
        at = at[sizes[at] > done]
    for i in np.flatnonzero(sizes > LONG_SPAN).tolist():
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return found


def gram_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place in ``at`` on, made from the words' own hashes."""
    if not len(at):
        return np.empty(0, np.uint64)
    found, reach = hashes, 1
    while reach < size:
        # Two runs of ``reach`` words make a longer one; the last two may overlap.
        step = min(reach, size - reach)
        joined = found[:len(found) - step] * _BASE
        joined += found[step:]
        joined ^= joined >> _HALF
        joined *= _FACTOR
        found, reach = joined, reach + step
    return scramble(found[at])


def windows(first: np.ndarray, size: int) -> np.ndarray:
    """Start of every run of ``size`` consecutive words that lies within one text."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[0], first[-1])
    return np.flatnonzero(left >= size) + first[0]


def _sliding(op: np.ufunc, a: np.ndarray, size: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= size:
        a, reach = op(a[:-reach], a[reach:]), reach * 2
    return op(a[:len(a) - (size - reach)], a[size - reach:]) if reach < size else a


def winnow(hashes: np.ndarray, first: np.ndarray, gram: int, span: int) -> np.ndarray:
    """Positions of the k-grams that are smallest in a window of neighbouring k-grams.

    ``hashes`` are those of the words and ``first`` the words of each text.
    Any two texts that share ``span`` words share a chosen k-gram inside them,
    with ``gram`` words, at the same place.  All positions of a tie are kept.
    Returns the positions, and beside them the k-grams' hashes.
    """
    at = windows(first, gram)
    if not len(at):
        return at, np.empty(0, np.uint64)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    grams[at] = gram_hashes(hashes, at, gram)
    width = span - gram + 1
    whole = windows(first, span)
    if not len(whole):
        return whole, np.empty(0, np.uint64)
    least = np.zeros(len(hashes) + width - 1, dtype=np.uint64)
    lowest = _sliding(np.minimum, grams, width)
    least[whole + width - 1] = lowest[whole]
    chosen = at[_sliding(np.maximum, least, width)[at] == grams[at]]
    return chosen, grams[chosen]
