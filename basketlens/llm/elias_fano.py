"""Rising sequences of whole numbers in little more than two bits each beyond their spread (Elias-Fano)."""

from __future__ import annotations

import numpy as np

_EACH_BYTE, _TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: The place of set bit number ``r`` of byte ``b``, at ``8 * b + r``.
_IN_BYTE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)]).ravel()


#: Values looked up at once; with so few, what is worked out for them stays in the processor's cache.
_AT_ONCE = 8192


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits as 64-bit words, with a word of zeros behind them."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)


class _Bits:
    """A row of bits that finds its set bits by their number."""

    def __init__(self, bits: np.ndarray):
        self.words = _packed(bits)
        self.before = np.r_[0, np.bitwise_count(self.words).cumsum(dtype=np.int64)[:-1]]  # set bits ahead of each word
        # Byte i of each number counts the set bits in bytes 0 to i of the word.
        ones = np.bitwise_count(self.words.view(np.uint8)).reshape(-1, 8)
        self.in_bytes = np.ascontiguousarray(ones.cumsum(axis=1, dtype=np.uint8)).view(np.uint64).ravel()

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The place of the set bit number ``rank``."""
        at = np.searchsorted(self.before, rank, side="right") - 1
        rest, counts = (rank - self.before[at]).astype(np.uint64), self.in_bytes[at]
        # The top bit of each byte tells whether its count is at most ``rest``; such bytes come before the bit's.
        shift = np.bitwise_count(((rest * _EACH_BYTE | _TOP_BITS) - counts) & _TOP_BITS).astype(np.uint64) << np.uint64(3)
        rest -= (counts << np.uint64(8)) >> shift & np.uint64(255)
        byte = self.words[at] >> shift & np.uint64(255)
        return at * 64 + shift.astype(np.int64) + _IN_BYTE[(byte << np.uint64(3) | rest).astype(np.int64)]


class EliasFano:
    """``values`` (rising, unsigned, below 2^64) with access by index and search by value, for many at a time.

    The low bits of each value lie side by side.  The high bits count, in unary, how many
    values share each of them.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = max(0, (top // max(self.size, 1)).bit_length() - 1)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        self.last = top >> self.width
        bits = np.zeros(self.size + self.last + 1, bool)
        bits[high + np.arange(self.size)] = True
        self.ones, self.zeros = _Bits(bits), _Bits(~bits)
        low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, count=self.width, bitorder="little")
        self.lows = _packed(low.ravel())

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(index), np.uint64)
        bit = index.astype(np.uint64) * np.uint64(self.width)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        # Shifting in two steps leaves nothing of the next word where the shift is zero.
        both = self.lows[word] >> shift | self.lows[np.minimum(word + 1, len(self.lows) - 1)] << (np.uint64(63) - shift) << np.uint64(1)
        return both & np.uint64((1 << self.width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        if len(index) > _AT_ONCE:
            return np.concatenate([self.get(index[i:i + _AT_ONCE]) for i in range(0, len(index), _AT_ONCE)])
        high = self.ones.select(index) - index
        return high.astype(np.uint64) << np.uint64(self.width) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each of ``values``, -1 where it does not occur."""
        if len(values) > _AT_ONCE:
            return np.concatenate([self.find(values[i:i + _AT_ONCE]) for i in range(0, len(values), _AT_ONCE)])
        values = np.asarray(values, np.uint64)
        if not self.size or not len(values):
            return np.full(len(values), -1)
        high = values >> np.uint64(self.width)
        inside = high <= np.uint64(self.last)
        high = np.where(inside, high, np.uint64(0)).astype(np.int64)
        end = self.zeros.select(high) - high
        start = np.where(high > 0, self.zeros.select(np.maximum(high - 1, 0)) - high + 1, 0)
        low = values & np.uint64((1 << self.width) - 1)
        limit, open_ = end.copy(), np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[start[open_] < end[open_]]
        found = inside & (start < limit)
        found[found] = self._low(start[found]) == low[found]
        return np.where(found, start, -1)
