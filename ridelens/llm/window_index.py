"""Full-text indexes over many short pieces that find the first occurrence of every window.

Both indexes hold a Burrows-Wheeler transform whose rows are sorted by their first ``length`` symbols and
then by text position.  Patterns of up to ``length`` symbols are found by backward search, and the
first row of a window's interval is its first occurrence in the text.  A piece is streamed from right
to left, starting at the interval of its last ``length - 1`` symbols, which the sorting has found: each step
prepends a symbol, which makes the match a whole window, and then lets go of the last one.
"""

from __future__ import annotations

import numpy as np


def _dense_rank(key: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    ordered = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return rank


def _shifted(a: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([a[by:], np.zeros(min(by, len(a)), a.dtype)])


def bounded_suffix_order(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions sorted by their next ``depth`` codes, then by position.

    Also returns which rows differ from the row before within ``depth`` codes, and within ``depth - 1``.
    """
    rank, covered = codes.astype(np.int64), 1
    while True:
        bits = max(1, int(rank.max(initial=0)).bit_length())
        take = min(63 // bits, -(-depth // covered)) if covered > 1 else min(63 // bits, max(2, (depth - 1) // 2))
        offsets = [min(covered * j, depth - covered) for j in range(take)]
        key = rank.copy()
        for off in offsets[1:]:
            key = (key << bits) | _shifted(rank, off)
        new = _dense_rank(key)
        if offsets[-1] + covered >= depth:
            break
        rank, covered = new, covered * take
    place = max(1, len(codes).bit_length())
    order = np.sort((new << place) | np.arange(len(codes))) & ((1 << place) - 1)
    ranked = new[order]
    differs = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    shorter = np.zeros(len(codes), bool)
    shorter[:1] = True
    for off in [*range(0, depth - 1 - covered, covered), depth - 1 - covered]:
        part = _shifted(rank, off)[order]
        shorter[1:] |= part[1:] != part[:-1]
    return order, differs, shorter


class WindowIndex:
    """Backward search over pieces of a text; subclasses say how the transform is stored."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, length: int):
        """``codes``: symbols of all pieces from 1, one after another; ``sizes``: symbols of each piece."""
        self.length = length
        self.ends = np.cumsum(sizes + 1) - 1
        self.sizes = sizes
        self.text = np.zeros(len(codes) + len(sizes), np.int64)
        self.text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes
        order, differs, shorter = bounded_suffix_order(self.text, length)
        self.samples = order[differs]
        self.sample_of = (np.cumsum(differs) - 1).astype(np.int32)
        heads = np.flatnonzero(shorter)
        self.head_of = np.repeat(heads, np.diff(np.append(heads, len(self.text))))
        row_of = np.empty(len(order), np.int32)
        row_of[order] = np.arange(len(order), dtype=np.int32)
        self.entry = self.head_of[row_of[self.ends - length + 1]]
        self.store(self.text[order - 1])

    def store(self, transform: np.ndarray) -> None:
        raise NotImplementedError

    def prepend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row whose text is at least ``symbol`` followed by the text of ``row``."""
        raise NotImplementedError

    def first_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Every window's position in the text, and the position of its first occurrence.

        Streams all pieces side by side, the longest ones first.
        """
        lanes = np.argsort(-self.sizes, kind="stable")
        sizes, ends = self.sizes[lanes], self.ends[lanes]
        row, at, first = self.entry[lanes], [], []
        for step in range(int(sizes.max(initial=0)) - self.length + 1):
            live = int(np.searchsorted(-sizes, -step - self.length + 1, side="left"))
            position = ends[:live] - self.length - step
            row = self.prepend(self.text[position], row[:live])
            at.append(position)
            first.append(self.samples[self.sample_of[row]])
            row = self.head_of[row]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *at]), np.concatenate([none, *first])


class RunLengthIndex(WindowIndex):
    """The transform as runs of equal symbols, with the text position sampled where a run of equal windows begins."""

    def store(self, transform: np.ndarray) -> None:
        start = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
        width = np.diff(np.append(start, len(transform)))
        self.stride = 2 * (len(transform) + 1)
        key = transform[start] * self.stride + start
        order = np.argsort(key)
        self.keys = np.concatenate([[-self.stride], key[order]])
        self.widths = np.concatenate([[0], width[order]])
        self.bases = np.cumsum(self.widths) - self.widths

    def prepend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        wanted = symbol * self.stride + row
        run = np.searchsorted(self.keys, wanted, side="left") - 1
        return self.bases[run] + np.minimum(wanted - self.keys[run], self.widths[run])


class WaveletIndex(WindowIndex):
    """The transform as a wavelet tree: one bit vector per binary digit of the symbols, with counts per 64 bits."""

    def store(self, transform: np.ndarray) -> None:
        n = len(transform)
        self.levels = []
        left = transform
        for digit in range(max(1, int(transform.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = ((left >> digit) & 1).astype(bool)
            padded = np.zeros((n // 64 + 1) * 64, bool)
            padded[:n] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((digit, packed, before, n - int(ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])
        symbols, counts = np.unique(transform, return_counts=True)
        shift = np.zeros(int(transform.max(initial=0)) + 1, np.int64)
        shift[symbols] = np.cumsum(counts) - counts
        shift[symbols] -= self._descend(symbols, np.zeros(len(symbols), np.int64))
        self.shift = shift

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for digit, packed, before, zeros in self.levels:
            word, bit = row >> 6, (row & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            row = np.where((symbol >> digit) & 1, zeros + ones, row - ones)
        return row

    def prepend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.shift[symbol] + self._descend(symbol, row)
