"""A compressed FM-index over integer sequences, searched for many patterns at once."""

import numpy as np


class Bits:
    """A bit vector in 64-bit words that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words).astype(np.int64))]

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Counts how often a symbol occurs before a place, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.levels = []
        for bit in reversed(range(width)):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            one_start, one_at = ones.ones(start), ones.ones(at)
            start = np.where(up, zeros + one_start, start - one_start)
            at = np.where(up, zeros + one_at, at - one_at)
        return at - start


class FMIndex:
    """Finds patterns of up to `longest` symbols in a sequence of integers from 0."""

    def __init__(self, sequence: np.ndarray, longest: int):
        self.sequence = sequence = np.r_[sequence + 1, 0]  # 0 ends it
        ranks, step = sequence.astype(np.int64), 1
        while True:  # ranks by the first `step` symbols, doubled each time
            following = np.zeros_like(ranks)
            following[:-step] = ranks[step:] + 1
            key = ranks * (len(sequence) + int(sequence.max()) + 2) + following
            order = np.argsort(key, kind="stable")
            ranks = np.empty_like(ranks)
            ranks[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
            step *= 2
            if step > longest or ranks[order[-1]] == len(ranks) - 1:
                break
        self.smaller = np.r_[0, np.cumsum(np.bincount(sequence))]
        self.before = WaveletTree(sequence[order - 1], max(1, int(sequence.max()).bit_length()))

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the stretches sequence[start:start + length] occur more than once.

        Searches backward from the last symbol of all of them, and gives up on one as soon as
        its interval holds a single place. Returns their starts and intervals' lower ends; equal
        stretches have equal ones.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.sequence), np.int64)
        for back in range(length - 1, -1, -1):
            symbol = self.sequence[starts + back]
            low = self.smaller[symbol] + self.before.count(symbol, low)
            high = self.smaller[symbol] + self.before.count(symbol, high)
            more = high - low > 1
            starts, low, high = starts[more], low[more], high[more]
        return starts, low
