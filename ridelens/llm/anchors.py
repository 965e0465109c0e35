"""Cutting symbol sequences into pieces such that equal windows always lie in pieces with equal anchors.

A window of ``length`` symbols is named by the least hash among its runs of ``anchor`` symbols.  Equal
windows have equal names wherever they stand, and neighbouring windows mostly share theirs, so a
document falls into pieces of about twenty windows.  Pieces can then be dealt out by anchor: whatever
machine gets an anchor sees every occurrence of each of its windows, and nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STEP = 1 << 17
LONGEST_RUN = 64
# A polynomial modulo 2^64 tells some patterned words of 1024 bytes or more not apart, so long words are hashed otherwise.
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any stretch of up to ``STEP`` and some symbols, from prefix sums of one polynomial."""

    def __init__(self, room: int = 1 << 13):
        self.up, self.down = _powers(_BASE, STEP + room), _powers(pow(_BASE, -1, 1 << 64), STEP + room)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def between(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (prefix[end] - prefix[start]) * self.down[start]


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column in one array, and the byte length of every text (NULL: 0)."""
    array = column.cast(pa.large_binary()).combine_chunks()
    array = array.chunk(0) if isinstance(array, pa.ChunkedArray) else array
    array = array.fill_null(b"") if array.null_count else array
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(array) else np.zeros(0, np.uint8)
    return raw, np.diff(offsets) if len(array) else np.zeros(0, np.int64)


@dataclass
class Symbols:
    """A sequence of symbols: their hashes, where each begins and ends in the bytes, and texts' lengths in symbols."""

    raw: np.ndarray
    begin: np.ndarray | None
    end: np.ndarray | None
    word_hash: np.ndarray | None
    sizes: np.ndarray

    def values(self, lo: int, hi: int) -> np.ndarray:
        return _RANDOM[self.raw[lo:hi]] if self.word_hash is None else self.word_hash[lo:hi]

    def codes(self) -> np.ndarray:
        """Equal symbols as equal small numbers from 1."""
        if self.word_hash is not None:
            return np.unique(self.word_hash, return_inverse=True)[1] + 1
        return np.cumsum(np.bincount(self.raw, minlength=256) > 0)[self.raw]

    def byte_span(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) byte of the symbols from ``start`` up to ``end``."""
        return (start, end) if self.begin is None else (self.begin[start], self.end[end - 1])

    def __len__(self) -> int:
        return len(self.raw) if self.begin is None else len(self.begin)


def as_bytes(raw: np.ndarray, sizes: np.ndarray, rolling: Rolling) -> Symbols:
    """Every byte is a symbol."""
    return Symbols(raw, None, None, None, sizes)


def as_words(raw: np.ndarray, sizes: np.ndarray, rolling: Rolling) -> Symbols:
    """Every run of bytes other than space and ``\\t`` to ``\\r`` is a symbol; runs end with their text."""
    dark = (raw != 32) & ((raw < 9) | (raw > 13))
    edge = np.zeros(len(raw) + 1, bool)
    edge[np.concatenate([[0], np.cumsum(sizes)])] = True
    follows = np.zeros(len(raw) + 1, bool)
    follows[1:] = dark
    begin = np.flatnonzero(dark & (edge[:-1] | ~follows[:-1]))
    before_edge = np.ones(len(raw), bool)
    before_edge[:-1] = edge[1:-1] | ~dark[1:]
    end = np.flatnonzero(dark & before_edge) + 1
    hashes = np.empty(len(begin), np.uint64)
    for at in range(0, len(raw), STEP):
        lo, hi = np.searchsorted(begin, [at, at + STEP])
        if lo == hi:
            continue
        prefix = rolling.prefix(_RANDOM[raw[at : at + STEP + LONG_WORD]])
        hashes[lo:hi] = rolling.between(prefix, begin[lo:hi] - at, np.minimum(end[lo:hi] - at, len(prefix) - 1))
    for i in np.flatnonzero(end - begin > LONG_WORD):
        digest = hashlib.blake2b(raw[begin[i] : end[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return Symbols(raw, begin, end, mixed(hashes), np.diff(np.searchsorted(begin, np.concatenate([[0], np.cumsum(sizes)]))))


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    return np.minimum(h[: len(h) - (width - done)], h[width - done :]) if done < width else h


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices ``start .. start + size - 1`` of every stretch, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


@dataclass
class Pieces:
    """Pieces of a sequence: first window, number of windows, anchor and a hash of the piece's symbols.

    ``loops`` says that the anchor stands twice in the piece, so that it may hold a window twice.
    """

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    loops: np.ndarray


def pieces(symbols: Symbols, length: int, anchor: int, rolling: Rolling, loops: bool) -> Iterator[Pieces]:
    """All windows of ``length`` symbols inside one text, as pieces of windows with a common anchor."""
    n = len(symbols)
    inside = np.ones(n, bool)
    ends = np.cumsum(symbols.sizes)
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, np.maximum(ends - length + 1, ends - symbols.sizes), 1)
    np.add.at(edges, ends, -1)
    inside = np.cumsum(edges[:-1]) == 0
    for at in range(0, n - length + 1, STEP):
        values = symbols.values(at, min(n, at + STEP + length - 1))
        prefix = rolling.prefix(values)
        grams = mixed((prefix[anchor:] - prefix[:-anchor]) * rolling.down[: len(prefix) - anchor])
        least = _sliding_min(grams, length - anchor + 1)
        ok = inside[at : at + len(least)]
        change = np.ones(len(least), bool)
        change[1:] = (least[1:] != least[:-1]) | (ok[1:] != ok[:-1])
        start = np.flatnonzero(change)
        windows = np.diff(np.append(start, len(least)))
        start, windows = start[ok[start]], windows[ok[start]]
        parts = -(-windows // LONGEST_RUN)
        if len(parts) and parts.max() > 1:
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            windows = np.minimum(np.repeat(windows, parts) - nth * LONGEST_RUN, LONGEST_RUN)
            start = np.repeat(start, parts) + nth * LONGEST_RUN
        key = mixed(rolling.between(prefix, start, start + windows + length - 1) + windows.astype(np.uint64))
        twice = np.zeros(len(start), bool)
        if loops and len(start):
            span = windows + length - anchor
            same = grams[ragged(start, span)] == np.repeat(least[start], span)
            twice = np.add.reduceat(same, np.cumsum(span) - span, dtype=np.int64) > 1
        yield Pieces(start + at, windows, mixed(least[start]), key, twice)


def repeated_windows(symbols: Symbols, length: int, rolling: Rolling) -> np.ndarray:
    """For every window of ``length`` symbols inside one text, in order, whether its hash stands elsewhere too.

    Windows that are told apart stand only once; those that are not may still differ.
    """
    n = len(symbols)
    hashes = [np.zeros(0, np.uint64)]
    for at in range(0, n - length + 1, STEP):
        prefix = rolling.prefix(symbols.values(at, min(n, at + STEP + length - 1)))
        hashes.append(mixed((prefix[length:] - prefix[:-length]) * rolling.down[: len(prefix) - length]))
    own = np.concatenate(hashes)[ragged(np.cumsum(symbols.sizes) - symbols.sizes, np.maximum(symbols.sizes - length + 1, 0))]
    ordered = np.sort(own)
    common = ordered[1:][ordered[1:] == ordered[:-1]]
    cell = np.zeros(1 << 22, bool)
    cell[common >> np.uint64(42)] = True
    out = cell[own >> np.uint64(42)]
    asked = np.flatnonzero(out)
    out[asked] = common[np.minimum(np.searchsorted(common, own[asked]), len(common) - 1)] == own[asked] if len(common) else False
    return out
