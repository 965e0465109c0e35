"""Removing long passages that an earlier document already holds.

A passage is a window of ``length`` symbols (bytes or words).  No machine sees the whole corpus:

1. Documents are dealt into blocks of a few megabytes.  Each block reports the anchors of its
   windows (see :mod:`ridelens.llm.anchors`), each once.
2. Anchors that occur more than once go back to the blocks that reported them.
3. The blocks send the pieces with those anchors, equal ones once, to the shards that own the anchors.
4. Every shard sets aside the pieces whose windows all stand once by their hashes, builds a compressed full-text
   index over the others, streams them through it and finds the first occurrence of each of their windows (see
   :mod:`ridelens.llm.window_index`).
5. The answers return to the blocks, which mark and cut the repeated windows.

A block sends an anchor or a piece once, however many of its documents hold it, so a passage
that a third of all documents share is no larger for a shard than the number of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.llm.anchors import Rolling, Symbols, as_bytes, as_words, pieces, ragged, repeated_windows, text_bytes
from ridelens.llm.blocks import ASK, NO_ID, arrays_of, column_of, in_blocks, runs_of, share_of, shared_numbers, table_of, text_size
from ridelens.llm.window_index import RunLengthIndex, WaveletIndex

ADDED = "kept binary, n_symbols long, n_removed long, removed array<struct<start:bigint,end:bigint>>"
SEND = "part long, block long, keys binary, docs binary, starts binary, sizes binary, texts binary"
ANSWER = "block long, keys binary, docs binary, starts binary, sizes binary, repeated binary"


@dataclass(frozen=True)
class Rule:
    """What repeats: windows of ``length`` symbols, found by anchors of ``anchor`` symbols.

    With ``within`` a window also repeats one that starts earlier in the same document.
    """

    symbols: object
    index: type
    length: int
    anchor: int
    within: bool
    joint: bytes


def byte_rule(length: int = 50) -> Rule:
    """Strings of ``length`` bytes that also start in a document of smaller id, by run-length index."""
    return Rule(as_bytes, RunLengthIndex, length, max(1, length // 3), False, b"")


def word_rule(length: int = 20) -> Rule:
    """Runs of ``length`` words that also start earlier, by wavelet-tree index."""
    return Rule(as_words, WaveletIndex, length, max(1, length * 2 // 5), True, b" ")


class Block:
    """The documents of one block in order of id, and the pieces of their windows."""

    def __init__(self, table: pa.Table, rule: Rule):
        ids = table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.table, self.ids = table.take(pa.array(self.order)), ids[self.order]
        self.rule, self.rolling = rule, Rolling()
        raw, sizes = text_bytes(self.table["text"])
        self.symbols: Symbols = rule.symbols(raw, sizes, self.rolling)
        found = list(pieces(self.symbols, rule.length, rule.anchor, self.rolling, rule.within))
        join = lambda name: np.concatenate([getattr(x, name) for x in found]) if found else np.zeros(0, np.int64)
        self.start, self.windows = join("start"), join("windows")
        self.anchor, self.key = join("anchor").astype(np.uint64), join("key").astype(np.uint64)
        self.loops = join("loops").astype(bool)
        self.doc_start = np.cumsum(self.symbols.sizes) - self.symbols.sizes
        self.doc = np.searchsorted(self.doc_start + self.symbols.sizes, self.start, side="right")


def _report(rule: Rule, parts: int):
    """Step 1: the block's distinct anchors; the lowest bit says that the block alone has it twice."""

    def report(table: pa.Table) -> pa.Table:
        block = Block(table, rule)
        anchor = block.anchor | np.uint64(1)
        order = np.argsort(anchor, kind="stable")
        ordered, ids = anchor[order], block.ids[block.doc[order]]
        start, end = runs_of(ordered)
        twice = ids[start] != ids[end - 1]
        if rule.within and len(start):
            twice = (end - start > 1) | np.logical_or.reduceat(block.loops[order], start)
        sent = ordered[start] - (~twice).astype(np.uint64)
        part = share_of(sent, parts)
        lo, hi = runs_of(part)
        own = table["block"][0].as_py()
        return table_of([(int(part[a]), own, sent[a:b]) for a, b in zip(lo, hi)], ASK)

    return report


def _send(rule: Rule, parts: int):
    """Step 3: pieces with common anchors, each distinct one with its first place in the block."""

    def send(docs: pa.Table, common: pa.Table) -> pa.Table:
        names = np.sort(column_of(common, "numbers", np.uint64))
        if not docs.num_rows or not len(names):
            return table_of([], SEND)
        block = Block(docs, rule)
        anchor = block.anchor | np.uint64(1)
        at = np.flatnonzero(names[np.minimum(np.searchsorted(names, anchor), len(names) - 1)] == anchor)
        at = at[np.sort(np.unique(block.key[at], return_index=True)[1])]
        part = share_of(anchor[at], parts)
        order = np.argsort(part, kind="stable")
        at, part = at[order], part[order]
        lo, hi = block.symbols.byte_span(block.start[at], block.start[at] + block.windows[at] + rule.length - 1)
        ids, starts = block.ids[block.doc[at]], (block.start - block.doc_start[block.doc])[at]
        rows = []
        for a, b in zip(*runs_of(part)):
            text = block.symbols.raw[ragged(lo[a:b], hi[a:b] - lo[a:b])]
            sizes = np.stack([hi[a:b] - lo[a:b], block.windows[at[a:b]]]).astype(np.int32)
            rows.append((int(part[a]), docs["block"][0].as_py(), block.key[at[a:b]], ids[a:b],
                         starts[a:b].astype(np.int64), sizes, text))
        return table_of(rows, SEND)

    return send


def _first_places(rule: Rule):
    """Step 4: index the pieces of one shard and tell for each where it first occurs and which of its windows repeat."""

    def find(table: pa.Table) -> pa.Table:
        key, doc = column_of(table, "keys", np.uint64), column_of(table, "docs", np.int64)
        start = column_of(table, "starts", np.int64)
        sizes = [x.reshape(2, -1) for x in arrays_of(table, "sizes", np.int32)]
        n_bytes, windows = np.concatenate(sizes, axis=1).astype(np.int64)
        raw = column_of(table, "texts", np.uint8)
        order = np.lexsort((start, doc))
        first = np.unique(key[order], return_index=True)[1]
        chosen = order[np.sort(first)]
        begins = np.cumsum(windows[chosen]) - windows[chosen]
        flags = np.zeros(int(windows[chosen].sum()), np.uint8)

        def symbols_of(which: np.ndarray) -> Symbols:
            text = raw[ragged((np.cumsum(n_bytes) - n_bytes)[which], n_bytes[which])]
            return rule.symbols(text, n_bytes[which], rolling)

        rolling = Rolling()
        twice = repeated_windows(symbols_of(chosen), rule.length, rolling)
        indexed = np.flatnonzero(np.logical_or.reduceat(twice, begins)) if len(chosen) else chosen
        if len(indexed):
            symbols, of = symbols_of(chosen[indexed]), doc[chosen[indexed]]
            index = rule.index(symbols.codes(), symbols.sizes, rule.length)
            at, origin = index.first_occurrences()
            own = np.searchsorted(index.ends, at)
            repeated = at != origin if rule.within else of[np.searchsorted(index.ends, origin)] != of[own]
            flags[begins[indexed][own] + at - (index.ends - index.sizes)[own]] = repeated
        by_key = np.argsort(key[chosen])
        rows, done = [], 0
        for block, size in zip(table["block"].to_pylist(), sizes):
            asked = key[done : done + size.shape[1]]
            hit = by_key[np.searchsorted(key[chosen], asked, sorter=by_key)]
            flag = flags[ragged(begins[hit], windows[chosen][hit])]
            rows.append((block, asked, doc[chosen][hit], start[chosen][hit], windows[chosen][hit], flag))
            done += size.shape[1]
        return table_of(rows, ANSWER)

    return find


def _cut(rule: Rule, schema: pa.Schema):
    """Step 5: mark the repeated windows of a block's documents and keep the rest."""

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        block = Block(docs, rule)
        symbols = block.symbols
        edges = np.zeros(len(symbols) + 1, np.int32)
        key = column_of(answers, "keys", np.uint64)
        if len(key) and len(block.key):
            doc, start = column_of(answers, "docs", np.int64), column_of(answers, "starts", np.int64)
            windows, flags = column_of(answers, "sizes", np.int64), column_of(answers, "repeated", np.uint8)
            by_key = np.argsort(key)
            hit = by_key[np.minimum(np.searchsorted(key, block.key, sorter=by_key), len(key) - 1)]
            at = np.flatnonzero(key[hit] == block.key)
            hit = hit[at]
            later = block.ids[block.doc[at]] != doc[hit]
            if rule.within:
                later |= (block.start - block.doc_start[block.doc])[at] != start[hit]
            gone = flags[ragged((np.cumsum(windows) - windows)[hit], windows[hit])].astype(bool)
            gone |= np.repeat(later, windows[hit])
            window = ragged(block.start[at], windows[hit])[gone]
            edges += np.bincount(window, minlength=len(edges)).astype(np.int32)
            edges -= np.bincount(window + rule.length, minlength=len(edges)).astype(np.int32)
        removed = np.cumsum(edges[:-1]) > 0
        kept, spans, n_removed = [], [], []
        for lo, size in zip(block.doc_start, symbols.sizes):
            own = removed[lo : lo + size]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])])
            n_removed.append(int(own.sum()))
            left = np.flatnonzero(~own) + lo
            if symbols.begin is None:
                kept.append(symbols.raw[left].tobytes())
            else:
                words = zip(symbols.begin[left].tolist(), symbols.end[left].tolist())
                kept.append(rule.joint.join([symbols.raw[a:b].tobytes() for a, b in words]))
        out = {name: block.table[name] for name in docs.column_names}
        out |= {"kept": kept, "n_symbols": symbols.sizes, "n_removed": n_removed, "removed": spans}
        return pa.table([_as(out[f.name], f.type) for f in schema], schema=schema)

    return cut


def _as(column, kind: pa.DataType):
    return column.cast(kind) if isinstance(column, pa.ChunkedArray) else pa.array(column, kind)


def cut_repeats(docs: DataFrame, rule: Rule, block_bytes: int = 1 << 22, shard_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` (``doc_id, text``) with what is left of each text once repeated windows are cut out.

    Adds ``kept`` (the remaining bytes, or the remaining words joined by one space), ``n_symbols``,
    ``n_removed`` and ``removed``, the maximal removed runs as ``start`` and ``end`` (exclusive).  Windows are judged on
    the input, not on what is left, and never span documents.  A NULL text is empty.  Rows of equal ``doc_id``
    count as the same place in the order, so they don't repeat each other; NULL ids come first.
    """
    total = text_size(docs)
    shards = 1 + total // shard_bytes
    ranges = 1 + shards // 16
    kept = [f for f in docs.schema.fields if f.name not in ("block", "kept", "n_symbols", "n_removed", "removed")]
    blocked = docs.select(*[f.name for f in kept], in_blocks(total, block_bytes))
    schema = T.StructType(kept + T.StructType.fromDDL(ADDED).fields)
    common = (
        blocked.groupBy("block").applyInArrow(_report(rule, ranges), ASK).groupBy("part").applyInArrow(shared_numbers, ASK)
    )
    sent = blocked.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(_send(rule, shards), SEND)
    answers = sent.groupBy("part").applyInArrow(_first_places(rule), ANSWER)
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _cut(rule, to_arrow_schema(schema)), schema
    )
