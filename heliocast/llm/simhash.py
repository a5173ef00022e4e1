"""64-bit SimHash fingerprints of word shingles, for whole Arrow blocks.

A shingle's hash is XXH64 with a seed; a fingerprint bit is set when it is set
in more than half of the text's shingle hashes, repeats included.
"""

from __future__ import annotations

import numpy as np
import xxhash

from heliocast.llm.arrow_text import NOT_SPACE, lower_ascii, spans

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))
_LANES = np.uint64(0x0001000100010001)


def _rotate(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of every ``data[start:end]``: slices of one length under 32 bytes go together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded.view(), (len(data) + 1, 8), (1, 1))
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    order = np.argsort(np.minimum(lengths, 32).astype(np.uint8), kind="stable")
    cuts = np.concatenate([[0], np.cumsum(np.bincount(np.minimum(lengths, 32), minlength=33))])
    for size in range(32):
        rows = order[cuts[size]:cuts[size + 1]]
        if len(rows):
            out[rows] = _short_xxh64(eight, starts[rows], size, seed)
    whole = data.tobytes() if cuts[32] < len(order) else b""
    for row in order[cuts[32]:].tolist():
        out[row] = xxhash.xxh64_intdigest(whole[starts[row]:ends[row]], seed)
    return out


def _short_xxh64(eight: np.ndarray, at: np.ndarray, size: int, seed: int) -> np.ndarray:
    h = np.full(len(at), (seed + int(P5) + size) % (1 << 64), np.uint64)
    done = 0
    while size - done >= 8:
        word = eight[at + done].view("<u8").ravel()
        h = _rotate(h ^ (_rotate(word * P2, 31) * P1), 27) * P1 + P4
        done += 8
    if done < size:
        rest = eight[at + done].view("<u8").ravel()
    if size - done >= 4:
        h = _rotate(h ^ ((rest & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        rest, done = rest >> np.uint64(32), done + 4
    while done < size:
        h = _rotate(h ^ ((rest & np.uint64(0xFF)) * P5), 11) * P1
        rest, done = rest >> np.uint64(8), done + 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int, seed: int) -> np.ndarray:
    """One fingerprint per text; a text of fewer words has one shingle, one without words is 0."""
    data = lower_ascii(data)
    inside = NOT_SPACE[data]
    starts, ends, first = spans(inside, bounds)
    counts = np.diff(first)
    out = np.zeros(len(counts), np.uint64)
    if not len(starts):
        return out
    # Words one space apart: of the gap after a word, only one byte stays.
    keep = inside.copy()
    inner = np.ones(len(starts), dtype=bool)
    inner[first[1:][first[1:] > 0] - 1] = False
    keep[ends[inner]] = True
    place = np.cumsum(keep) - keep
    joined = np.where(inside, data, np.uint8(0x20))[keep]
    new_starts = place[starts]
    new_ends = new_starts + (ends - starts)

    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], shingles)
    last = np.minimum(at + shingle, np.repeat(first[1:], shingles)) - 1
    hashes = xxh64(joined, new_starts[at], new_ends[last], seed)

    some = np.flatnonzero(shingles)
    sets = _bits_set(hashes, begin[some]) * 2 > shingles[some][:, None]
    out[some] = np.packbits(sets, axis=1, bitorder="little").view("<u8").ravel()
    return out


def _bits_set(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set, from each beginning to the next."""
    # Four 16-bit counters share one 64-bit sum, so a part has fewer than 2**16 hashes.
    parts = np.union1d(begin, np.arange(0, len(hashes), 0xFFFF))
    counts = np.empty((len(parts), 64), np.int64)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, parts)
        for lane in range(4):
            counts[:, bit + 16 * lane] = (sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF)
    return np.add.reduceat(counts, np.searchsorted(parts, begin), axis=0)
