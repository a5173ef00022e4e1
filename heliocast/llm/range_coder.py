"""Adaptive range coder for blocks of token ids.

A block is cut into lanes that are coded side by side, one id of each lane per
step, and share one model that starts anew with the block.  The order-2 and the
order-1 context each put their probability on the id that followed them last;
order 0 spreads its own over all ids by their counts.  The three distributions
are added up by weight into the one by which the range coder codes each id.  The
weights are how often each context was right before, given its record.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 128
_HEADER = struct.Struct("<IIII")
_CONTEXTS = 1 << 18
_TOTAL_BITS, _ID_BITS, _NEAR_BITS = 30, 24, 8
_WORD = np.uint64(32)
_U = np.uint64


class Model:
    """Mixed predictions that coder and decoder learn alike from the ids of earlier steps."""

    def __init__(self, n_ids: int, lanes: int) -> None:
        # Per context the id that followed it last, times 4, and how often in a row, up to 3.
        self.after1, self.after2 = np.zeros(n_ids, np.int32), np.zeros(_CONTEXTS, np.int32)
        self.counts = np.zeros(n_ids, np.int64)
        self.uncounted: list[np.ndarray] = []
        self.outcomes = np.ones((16, 3))
        self.last1 = self.last2 = np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self) -> None:
        """Set what each context expects, the weights of the three orders, and the cumulated shares of order 0."""
        self.at2 = (self.last2 * 0x9E3779B1 + self.last1 * 0x85EBCA6B >> 7) & (_CONTEXTS - 1)
        after2, after1 = self.after2.take(self.at2), self.after1.take(self.last1)
        self.guess2, self.guess1 = after2 >> 2, after1 >> 2
        self.trust2, self.trust1 = after2 & 3, after1 & 3
        self.record = self.trust2 * 4 + self.trust1
        # Order 0 keeps at least one part in 32, so that every id has a share of its own.
        shares = self.outcomes[:, :2] / self.outcomes.sum(axis=1, keepdims=True) * (31 / 32)
        weights = (shares * (1 << _TOTAL_BITS)).astype(np.int64)
        self.weight2, self.weight1 = weights[:, 0].take(self.record), weights[:, 1].take(self.record)
        self.weight0 = (1 << _TOTAL_BITS) - self.weight2 - self.weight1
        if self.step < 8 or self.step % 8 == 0:
            if self.uncounted:
                self.counts += np.bincount(np.concatenate(self.uncounted), minlength=len(self.counts))
                self.uncounted = []
            spare = (1 << _ID_BITS) - len(self.counts)
            widths = 1 + self.counts * spare // max(int(self.counts.sum()), 1)
            self.ids, self.borders = np.concatenate([[0], np.cumsum(widths)]).astype(np.int32), None

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of all smaller ids and of each lane's id itself, in parts of the total."""
        start = self.ids.take(ids) * self.weight0 >> _ID_BITS
        width = (self.ids.take(ids + 1) * self.weight0 >> _ID_BITS) - start
        for guess, weight in ((self.guess2, self.weight2), (self.guess1, self.weight1)):
            start += weight * (guess < ids)
            width += weight * (guess == ids)
        return start, width

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id of each lane whose share holds ``value``."""
        found = np.full(len(value), -1)
        rest = value.copy()
        for guess, weight in ((self.guess2, self.weight2), (self.guess1, self.weight1)):
            start, width = self.share(guess)
            after = value - start
            np.copyto(found, guess, where=(after >= 0) & (after < width))
            rest -= weight * (after >= width)
        # Without the weights on single ids, order 0 alone is left.
        unknown = np.flatnonzero(found < 0)
        place = ((rest[unknown] + 1 << _ID_BITS) - 1) // self.weight0[unknown]
        found[unknown] = self._holder(place)
        return found

    def _holder(self, place: np.ndarray) -> np.ndarray:
        """The ids whose order-0 shares hold these places; most places have no border of shares near them."""
        if self.borders is None:
            self.borders = np.append(0, np.cumsum(np.bincount(self.ids >> _NEAR_BITS, minlength=1 << _ID_BITS - _NEAR_BITS)))
        near = place >> _NEAR_BITS
        found = self.borders.take(near + 1)
        between = np.flatnonzero(found != self.borders.take(near))
        found[between] = np.searchsorted(self.ids, place[between].astype(np.int32), side="right")
        return found - 1

    def learn(self, ids: np.ndarray) -> None:
        right2, right1 = ids == self.guess2, ids == self.guess1
        outcome = np.where(right2, 0, 2 - right1)
        self.outcomes += np.bincount(self.record * 3 + outcome, minlength=48).reshape(16, 3)
        self.after2[self.at2] = ids * 4 + np.minimum(self.trust2 + 1, 3) * right2
        self.after1[self.last1] = ids * 4 + np.minimum(self.trust1 + 1, 3) * right1
        self.uncounted.append(ids)
        self.last2, self.last1 = self.last1, ids
        self.step += 1

    def keep(self, lanes: int) -> None:
        """Go on with the first lanes; the others are at their end."""
        self.last1, self.last2 = self.last1[:lanes], self.last2[:lanes]


def _lengths(n: int) -> np.ndarray:
    """Ids of each lane, the longer ones first."""
    lanes = -(-n // STEPS)
    return n // lanes + (np.arange(lanes) < n % lanes) if n else np.zeros(0, np.int64)


def encode(ids: np.ndarray) -> bytes:
    """One block: header with a checksum, words of each lane, and the words."""
    lengths = _lengths(len(ids))
    lanes, begins = len(lengths), np.cumsum(lengths) - lengths
    n_ids = int(ids.max()) + 1 if len(ids) else 0
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words = np.zeros((2 * STEPS + 4, lanes), np.uint64)
    filled = np.ones(lanes, np.int64)  # the first word stays 0: nothing is carried beyond it

    model = Model(n_ids, lanes)
    for step in range(int(lengths[0]) if lanes else 0):
        active = int(np.count_nonzero(lengths > step))
        model.keep(active)
        now = ids[begins[:active] + step].astype(np.int64)
        model.predict()
        start, share = (x.view(np.uint64) for x in model.share(now))
        unit = width[:active] >> _U(_TOTAL_BITS)
        moved = low[:active] + unit * start
        carried = np.flatnonzero(moved < low[:active])
        words[filled[carried] - 1, carried] += _U(1)
        left = unit * share
        out = np.flatnonzero(left < _U(1 << 32))
        words[filled[out], out] = moved[out] >> _WORD
        filled[out] += 1
        moved[out] <<= _WORD
        left[out] <<= _WORD
        low[:active], width[:active] = moved, left
        model.learn(now)
    # One more word that lies in the last interval ends each lane; zeros follow it.
    each = np.arange(lanes)
    words[filled, each] = (low >> _WORD) + ((low & _U(0xFFFFFFFF)) > 0)
    filled += 1
    words = words[:filled.max(initial=1)]
    for place in range(len(words) - 1, 0, -1):
        words[place - 1] += words[place] >> _WORD
    used = np.arange(len(words)) < filled[:, None]
    used[:, 0] = False
    body = (filled - 1).astype("<u2").tobytes() + words.T.astype("<u4")[used].tobytes()
    return _HEADER.pack(len(ids), n_ids, lanes, zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ``ValueError``."""
    n, n_ids, lanes, checksum = _HEADER.unpack_from(block)
    body = block[_HEADER.size:]
    if zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    lengths = _lengths(n)
    sizes = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u4", offset=2 * lanes), [0, 0]]).astype(np.uint64)
    ends = np.cumsum(sizes)
    place = ends - sizes

    def following(at: np.ndarray) -> np.ndarray:
        found = np.where(place[at] < ends[at], words[np.minimum(place[at], len(words) - 1)], _U(0))
        place[at] += 1
        return found

    every = np.arange(lanes)
    code = following(every) << _WORD
    code |= following(every)
    width = np.full(lanes, (1 << 64) - 1, np.uint64)

    out = np.zeros((int(lengths[0]) if lanes else 0, lanes), np.uint32)
    model = Model(n_ids, lanes)
    for step in range(int(lengths[0]) if lanes else 0):
        active = int(np.count_nonzero(lengths > step))
        model.keep(active)
        model.predict()
        unit = width[:active] >> _U(_TOTAL_BITS)
        now = model.find((code[:active] // unit).view(np.int64))
        start, share = (x.view(np.uint64) for x in model.share(now))
        rest, left = code[:active] - unit * start, unit * share
        full = np.flatnonzero(left < _U(1 << 32))
        rest[full] = rest[full] << _WORD | following(full)
        left[full] <<= _WORD
        code[:active], width[:active] = rest, left
        model.learn(now)
        out[step, :active] = now
    return out.T[np.arange(len(out)) < lengths[:, None]]
