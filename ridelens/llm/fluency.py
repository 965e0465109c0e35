"""Scoring documents with a stupid-backoff language model over the counts of the whole corpus."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.llm.anchors import Rolling, as_words, mixed, text_bytes
from ridelens.llm.blocks import arrays_of, column_of, in_blocks, runs_of, share_of, table_of, text_size
from ridelens.llm.mixing import word_count

ASKED = "part long, block long, size int, grams binary, counts binary"
TOTALS = "part long, block long, size int, counts binary"
ADDED = "n_words long, log_score double, fluency double"
_STEP = np.uint64(0xD6E8FEB86659FD93)
# N-grams are told apart by 56 bits; each further byte would add a fifth to the exchange.
_KEPT_BITS = ~np.uint64(0xFF)


def _steps(ascending: np.ndarray) -> np.ndarray:
    """Ascending numbers as differences, byte by byte: the high bytes are then mostly 0 and pack well."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(len(ascending), 8).T


def _ascending(steps: np.ndarray) -> np.ndarray:
    """The numbers behind :func:`_steps`."""
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, len(steps) // 8).T).view(np.uint64).ravel(), dtype=np.uint64)


class _Words:
    """The word hashes of a block, and its n-grams by last word."""

    def __init__(self, table: pa.Table):
        symbols = as_words(*text_bytes(table["text"]), Rolling())
        self.words, self.sizes = symbols.word_hash, symbols.sizes
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.made: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Last positions of the n-grams inside one document, and their hashes."""
        if n not in self.made:
            last = np.flatnonzero(self.place >= n - 1)
            h = np.zeros(len(last), np.uint64)
            for back in range(n - 1, -1, -1):
                h = mixed(h * _STEP + self.words[last - back])
            self.made[n] = last, h & _KEPT_BITS
        return self.made[n]

    def elsewhere(self, n: int, totals: _Known) -> np.ndarray:
        """For every position, how often the n-gram that ends there occurs in other documents."""
        last, grams = self.grams(n)
        found = totals.of(grams)
        # One occurrence is its own document's; only more frequent ones need their document's count.
        many = np.flatnonzero(found > 1)
        document = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)[last[many]]
        _, at, own = np.unique(mixed(grams[many] + document * _STEP), return_inverse=True, return_counts=True)
        found[found == 1] = 0
        found[many] -= own[at]
        out = np.zeros(len(self.words), np.int64)
        out[last] = found
        return out

    def asked(self, n: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams that other documents may have, in order of hash, and their counts in the block.

        Another document can only have an n-gram if it has both its shorter grams; ``shorter`` counts these.
        """
        last, grams = self.grams(n)
        if shorter is not None:
            grams = grams[(shorter[last] > 0) & (shorter[last - 1] > 0)]
        ordered = np.sort(grams)
        start, end = runs_of(ordered)
        return ordered[start], (end - start).astype(np.int32)

    def known(self, totals: pa.Table, order: int) -> list[np.ndarray]:
        """For n from 1 to ``order``, the counts of :meth:`elsewhere`, from the totals that the block got back."""
        found: list[np.ndarray] = []
        totals = totals.sort_by("part")
        for n in range(1, order + 1):
            grams, _ = self.asked(n, found[-1] if found else None)
            own = totals.filter(pa.array(np.equal(totals["size"].to_numpy(), n)))
            found.append(self.elsewhere(n, _Known(grams, column_of(own, "counts", np.int64))))
        return found


class _Known:
    """Corpus counts of n-grams in order of hash."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = grams, counts

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Count of every n-gram; 0 if it isn't known."""
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.counts[at], 0)


def _count(n: int, parts: int):
    """The block's n-grams with their counts, for the ranges of the count table."""

    def count(docs: pa.Table, totals: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return table_of([], ASKED)
        block = _Words(docs)
        distinct, counts = block.asked(n, block.known(totals, n - 1)[-1] if n > 1 else None)
        part = share_of(distinct, parts)
        own = docs["block"][0].as_py()
        rows = [(int(part[a]), own, n, _steps(distinct[a:b]), counts[a:b]) for a, b in zip(*runs_of(part))]
        return table_of(rows, ASKED)

    return count


def _total(table: pa.Table) -> pa.Table:
    """One range of the count table: for every block its n-grams' sums over all blocks, in the order it sent them."""
    each = [_ascending(x) for x in arrays_of(table, "grams", np.uint8)]
    grams, counts = np.concatenate(each), column_of(table, "counts", np.int32)
    order = np.argsort(grams, kind="stable")
    start, _ = runs_of(grams[order])
    distinct, sums = grams[order][start], np.add.reduceat(counts[order].astype(np.int64), start)
    back = [sums[np.searchsorted(distinct, own)] for own in each]
    return table_of(list(zip(*(table[c].to_pylist() for c in ("part", "block", "size")), back)), TOTALS)


def _score(order: int, backoff: float, total: int, schema: pa.Schema):
    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return schema.empty_table()
        block = _Words(docs)
        known = block.known(totals, order)
        logs = np.zeros(len(block.words))
        for n in range(1, order + 1):
            found = known[n - 1].astype(np.float64)
            if n == 1:
                logs = np.log(np.maximum(found, 1) / total)
            else:
                context = np.concatenate([[1], known[n - 2][:-1]]) if len(found) else found
                hit = found > 0
                logs[block.grams(n)[0]] += np.log(backoff)
                logs[hit] = np.log(found[hit] / context[hit])
        sums = np.concatenate([[0.0], np.cumsum(logs)])
        ends = np.cumsum(block.sizes)
        log_score = sums[ends] - sums[ends - block.sizes]
        out = {"n_words": block.sizes, "log_score": log_score, "fluency": log_score / np.maximum(block.sizes, 1)}
        columns = [docs[f.name].cast(f.type) if f.name not in out else pa.array(out[f.name], f.type) for f in schema]
        return pa.table(columns, schema=schema)

    return score


def score_fluency(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_bytes: int = 1 << 22) -> DataFrame:
    """``docs`` (``doc_id, text``) with the log score of each text under a model of the whole corpus.

    Words are cut at blanks.  All counts leave out the document that is scored, which would otherwise make
    any nonsense look familiar.  A word scores the count of the longest n-gram (up to ``order`` words) that ends with it
    and occurs in another document, over the count of the n-gram without it, times ``backoff`` for every
    longer n-gram tried; a word of its own scores its count, at least 1, over all words.  Adds ``n_words``, ``log_score`` (the
    sum of natural logarithms) and ``fluency`` (their mean; 0 without words).  NULL texts have no words.

    The count table of each n is dealt by hash.  Blocks of documents send their n-grams with local
    counts, so that a frequent one is one entry for each block, and get back the sums alone, in the order sent.  Another
    document can only have an n-gram if it has both its shorter grams, so others aren't sent.
    """
    total = text_size(docs)
    n_words = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 1
    kept = [f for f in docs.schema.fields if f.name not in ("block", "n_words", "log_score", "fluency")]
    blocked = docs.select(*[f.name for f in kept], in_blocks(total, block_bytes))
    parts = 1 + total // (4 * block_bytes)
    totals = [docs.sparkSession.createDataFrame([], T.StructType.fromDDL(TOTALS))]
    for n in range(1, order + 1):
        known = reduce(DataFrame.unionAll, totals).groupBy("block")
        asked = blocked.groupBy("block").cogroup(known).applyInArrow(_count(n, parts), ASKED)
        totals.append(asked.groupBy("part").applyInArrow(_total, TOTALS))
    schema = T.StructType(kept + T.StructType.fromDDL(ADDED).fields)
    return (
        blocked.groupBy("block")
        .cogroup(reduce(DataFrame.unionAll, totals).groupBy("block"))
        .applyInArrow(_score(order, backoff, n_words, to_arrow_schema(schema)), schema)
    )
