"""Joining documents whose sets of word n-grams are similar, and grouping what is linked.

The Jaccard similarity of two sets is the size of their intersection over that of their union.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.anchors import Rolling, as_words, mixed, ragged, text_bytes
from ridelens.llm.blocks import NO_ID, arrays_of, column_of, in_blocks, runs_of, share_of, table_of, text_size, text_slices
from ridelens.llm.components import components
from ridelens.llm.storage import stored

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_STEP = np.uint64(0xD6E8FEB86659FD93)
GROUPS = 512
LEAF = 16
# Hash cells in which the holders of all shingles are counted, and ranges in which these counts are summed up.
CELLS, RANGES = 1 << 18, 16
PROFILE = "docs binary, sizes binary, keys binary, part long, holders binary"
HOLDERS = "part long, holders binary"
ASK = "part long, block long, grams binary, holders binary"
POINTS = "part long, docs binary, sizes binary, keys binary, points binary, grams binary, holders binary"
SETS = "group long, left long, right long, chunk long, doc long, grams binary"


@dataclass(frozen=True)
class Rule:
    """Sets of ``words``-word shingles link from ``percent`` of similarity."""

    words: int
    percent: int

    def links(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets of sizes ``a`` and ``b`` with so many common elements (or at most so many) link (or may)."""
        return (100 + self.percent) * common >= self.percent * (a + b)

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Two linked sets share one of their first so many elements, in any order common to all sets."""
        return np.where(sizes > 0, sizes + (-self.percent * sizes) // 100 + 1, 0)


class Sets:
    """The shingle sets of a table's documents, in order of id.

    ``grams`` holds each set's distinct hashes, one set after another; with ``spread``, which tells how common the
    shingles of each hash cell are, the rarest come first.
    """

    def __init__(self, table: pa.Table, rule: Rule, spread: np.ndarray | None = None):
        ids = table["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        raw, n_bytes = text_bytes(table["text"].take(pa.array(order)))
        symbols = as_words(_LOWER[raw], n_bytes, Rolling())
        words, sizes = symbols.word_hash, symbols.sizes
        begins = np.cumsum(sizes) - sizes
        count = np.where(sizes > 0, np.maximum(sizes - rule.words + 1, 1), 0)
        first, doc = ragged(begins, count), np.repeat(np.arange(len(sizes)), count)
        length = np.minimum(sizes, rule.words)[doc]
        grams = length.astype(np.uint64)
        for i in range(rule.words):
            there = i < length
            grams = np.where(there, mixed(grams * _STEP + words[np.where(there, first + i, 0)]), grams) if len(words) else grams
        sort = np.argsort(grams)
        if spread is not None:
            sort = sort[np.argsort(spread[cell_of(grams[sort])], kind="stable")]
        place = doc.astype(np.uint16 if len(sizes) < 1 << 16 else np.int64)
        sort = sort[np.argsort(place[sort], kind="stable")]
        grams, doc = grams[sort], doc[sort]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
        self.grams, self.doc = grams[new], doc[new]
        self.sizes = np.bincount(self.doc, minlength=len(sizes))
        self.begins = np.cumsum(self.sizes) - self.sizes
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.grams + _STEP))])
        self.keys = mixed(sums[self.begins + self.sizes] - sums[self.begins] + self.sizes.astype(np.uint64))


def cell_of(grams: np.ndarray) -> np.ndarray:
    """The hash cell of each shingle."""
    return (grams & np.uint64(CELLS - 1)).astype(np.int64)


def points_of(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets, how many of its elements fall into each of the hash groups."""
    cell = owner * GROUPS + (grams >> np.uint64(55)).astype(np.int64)
    return np.bincount(cell, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.uint32)


class CountTree:
    """An R-tree over group counts: nodes hold the greatest counts and the smallest size below them.

    Two sets have at most the sum of the smaller of their counts in common, and a set has no more in
    common with any set below a node than that sum with the node's counts.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, rule: Rule):
        self.rule, self.order = rule, np.lexsort((*points[:, :2].T, sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            most, least = self.levels[-1]
            cut = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(most, cut), np.minimum.reduceat(least, cut)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Sets that may link with one of these counts and this size."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            at = at[self.rule.links(np.minimum(most[at], point).sum(axis=1), size, least[at])]
            if depth:
                below = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = below[below < len(self.levels[depth - 1][1])]
        return self.order[at]


def _spanning(points: np.ndarray, sizes: np.ndarray, rule: Rule, verify=None) -> list[tuple[int, int]]:
    """Links that hold together whatever is linked: a search from set to set that reaches each once."""
    tree, open_ = CountTree(points, sizes, rule), np.ones(len(sizes), bool)
    links = []
    for root in range(len(sizes)):
        if not open_[root]:
            continue
        open_[root], todo = False, [root]
        while todo and open_.any():
            here = todo.pop()
            near = tree.near(points[here], sizes[here])
            near = near[open_[near]]
            near = near[verify(here, near)] if verify and len(near) else near
            open_[near] = False
            links += [(here, int(x)) for x in near]
            todo += near.tolist()
    return links


def _profile(rule: Rule):
    """Sizes and hashes of the sets; after a task's last slice also how many shingles of its sets fall into each hash cell."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, none = np.zeros(CELLS, np.int64), np.zeros(0, np.int64)
        for table in text_slices(batches):
            sets = Sets(table, rule)
            holders += np.bincount(cell_of(sets.grams), minlength=CELLS)
            yield from table_of([(sets.ids, sets.sizes, sets.keys, None, none)], PROFILE).to_batches()
        if holders.any():
            counts = enumerate(np.split(holders, RANGES))
            yield from table_of([(none, none, none, part, x) for part, x in counts], PROFILE).to_batches()

    return profile


def _sum_holders(table: pa.Table) -> pa.Table:
    total = np.sum(arrays_of(table, "holders", np.int64), axis=0)
    return table_of([(table["part"][0].as_py(), total)], HOLDERS)


def _spread(profile: DataFrame) -> np.ndarray:
    """How common the shingles of each hash cell are in the whole corpus, in eighths of a power of two."""
    counts = profile.where("part IS NOT NULL").select("part", "holders").groupBy("part").applyInArrow(_sum_holders, HOLDERS)
    holders = column_of(counts.orderBy("part").toArrow(), "holders", np.int64)
    return (8 * np.log2(1 + holders)).clip(0, 255).astype(np.uint8) if len(holders) else np.zeros(CELLS, np.uint8)


def _unpack(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        ids, sizes = column_of(table, "docs", np.int64), column_of(table, "sizes", np.int64)
        keys = column_of(table, "keys", np.uint64).view(np.int64)
        yield pa.record_batch({"id": ids, "n_shingles": sizes, "set_key": keys})


def _ask(rule: Rule, spread: np.ndarray, parts: int):
    """The prefix elements of a block's sets, only of those in ``firsts``; equal sets ask once."""

    def ask(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        if not docs.num_rows or not firsts.num_rows:
            return table_of([], ASK)
        sets = Sets(_only(docs, firsts["first"].to_numpy()), rule, spread)
        at = ragged(sets.begins, rule.prefix(sets.sizes))
        grams = mixed(sets.grams[at])
        order = np.argsort(grams, kind="stable")
        grams, holder = grams[order], sets.doc[at][order].astype(np.int32)
        part, own = share_of(grams, parts), docs["block"][0].as_py()
        return table_of([(int(part[a]), own, grams[a:b], holder[a:b]) for a, b in zip(*runs_of(part))], ASK)

    return ask


def _shared(table: pa.Table) -> pa.Table:
    """Of the elements in one hash range, those of several sets, for every block that has them; ``holders`` is a hash of these sets."""
    each, holders = arrays_of(table, "grams", np.uint64), arrays_of(table, "holders", np.int32)
    blocks = np.repeat(table["block"].to_numpy().astype(np.uint64), [len(x) for x in each])
    grams, sets = np.concatenate(each), mixed((blocks << np.uint64(32)) + np.concatenate(holders).astype(np.uint64) + _STEP)
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    start, end = runs_of(grams)
    several = end - start > 1
    common, sharing = grams[start[several]], np.add.reduceat(sets[order], start)[several]
    rows = []
    for part, block, own in zip(table["part"].to_pylist(), table["block"].to_pylist(), each):
        found, at, _ = np.intersect1d(common, own, return_indices=True)
        rows.append((part, block, found, sharing[at]))
    return table_of(rows, ASK)


def _only(docs: pa.Table, ids: np.ndarray) -> pa.Table:
    own = docs["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
    return docs.filter(pa.array(np.isin(own, ids)))


def _send_points(rule: Rule, spread: np.ndarray, parts: int):
    """Distinct sets of a block as points, to every hash range that holds a prefix element they share with others.

    Near copies share many elements.  Of those that exactly the same sets share, only the least is used: these sets all meet there.
    """

    def send(docs: pa.Table, common: pa.Table) -> pa.Table:
        names, sharing = column_of(common, "grams", np.uint64), column_of(common, "holders", np.uint64)
        if not docs.num_rows or not len(names):
            return table_of([], POINTS)
        order = np.argsort(names)
        names = np.sort(names[order][np.unique(sharing[order], return_index=True)[1]])
        sets = Sets(docs, rule, spread)
        one = np.zeros(len(sets.ids), bool)
        one[np.unique(sets.keys, return_index=True)[1]] = True
        at = ragged(sets.begins, np.where(one, rule.prefix(sets.sizes), 0))
        grams = mixed(sets.grams[at])
        shared = names[np.minimum(np.searchsorted(names, grams), len(names) - 1)] == grams
        grams, doc = grams[shared], sets.doc[at][shared]
        sent, place = np.unique(doc, return_inverse=True)
        whole = ragged(sets.begins[sent], sets.sizes[sent])
        points = points_of(sets.grams[whole], np.repeat(np.arange(len(sent)), sets.sizes[sent]), len(sent))
        part = share_of(grams, parts)
        order = np.argsort(part, kind="stable")
        grams, place, part = grams[order], place[order], part[order]
        rows = []
        for a, b in zip(*runs_of(part)):
            used, holder = np.unique(place[a:b], return_inverse=True)
            own = sent[used]
            rows.append((int(part[a]), sets.ids[own], sets.sizes[own], sets.keys[own], points[used], grams[a:b], holder.astype(np.int32)))
        return table_of(rows, POINTS)

    return send


def _candidates(rule: Rule):
    """Links between sets that share a prefix element and may be similar by their counts."""

    def find(table: pa.Table) -> pa.Table:
        ids, sizes = column_of(table, "docs", np.int64), column_of(table, "sizes", np.int64)
        keys, points = column_of(table, "keys", np.uint64), column_of(table, "points", np.uint32).reshape(-1, GROUPS)
        each = arrays_of(table, "docs", np.int64)
        shift = np.cumsum([0, *map(len, each)])
        holders = [x + s for x, s in zip(arrays_of(table, "holders", np.int32), shift)]
        grams, holder = column_of(table, "grams", np.uint64), np.concatenate(holders)
        by_id = np.argsort(ids, kind="stable")
        distinct, first, same = np.unique(keys[by_id], return_index=True, return_inverse=True)
        first, of = by_id[first], np.empty(len(ids), np.int64)
        of[by_id] = same
        ids, sizes, points, holder = ids[first], sizes[first], points[first], of[holder]
        order = np.lexsort((holder, grams))
        grams, holder = grams[order], holder[order]
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (holder[1:] != holder[:-1])])
        grams, holder = grams[new], holder[new]
        start, end = runs_of(grams)
        width = end - start
        pairs = [np.zeros((0, 2), np.int64)]
        for n in range(2, LEAF + 1):
            members = holder[start[width == n][:, None] + np.arange(n)]
            a, b = np.triu_indices(n, 1)
            pairs.append(np.unique(np.stack([members[:, a].ravel(), members[:, b].ravel()], axis=1), axis=0) if len(members) else pairs[0])
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        fits = np.concatenate([np.zeros(0, bool), *(
            rule.links(np.minimum(points[x], points[y]).sum(axis=1), sizes[x], sizes[y])
            for x, y in zip(np.array_split(a, 1 + len(a) // 16384), np.array_split(b, 1 + len(b) // 16384))
        )])
        links = [np.stack([a[fits], b[fits]], axis=1)]
        root = np.arange(len(ids))
        done = set()
        for lo, hi in zip(start[width > LEAF], end[width > LEAF]):
            members = holder[lo:hi]
            if (name := members.tobytes()) in done or (root[members] == root[members[0]]).all():
                continue
            done.add(name)
            found = np.array(_spanning(points[members], sizes[members], rule), np.int64).reshape(-1, 2)
            links.append(members[found])
            for x, y in members[found]:
                if root[x] != root[y]:
                    root[root == root[y]] = root[x]
        a, b = np.concatenate(links).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return find


def _fetch(rule: Rule):
    """The sets of the candidates in a block, for every pair of chunks of their group that needs them."""

    def fetch(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        if not docs.num_rows or not wanted.num_rows:
            return table_of([], SETS)
        names = wanted["doc"].to_numpy()
        sets = Sets(_only(docs, names), rule)
        at = np.searchsorted(sets.ids, names)
        rows = []
        for i, group, left, right, chunk in zip(at, *(wanted[c].to_pylist() for c in ("group", "left", "right", "chunk"))):
            grams = sets.grams[sets.begins[i] : sets.begins[i] + sets.sizes[i]]
            rows.append((group, left, right, chunk, int(sets.ids[i]), grams))
        return table_of(rows, SETS)

    return fetch


def _verify(rule: Rule):
    """Links of true similarity that hold each group, or pair of its chunks, together."""

    def verify(table: pa.Table) -> pa.Table:
        task = np.stack([table[c].to_numpy() for c in ("group", "left", "right")], axis=1)
        order = np.lexsort(task.T)
        doc, grams = table["doc"].to_numpy()[order], arrays_of(table.take(pa.array(order)), "grams", np.uint64)
        task = task[order]
        start = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]).any(axis=1)]))
        links = []
        for lo, hi in zip(start, np.append(start[1:], len(task))):
            own, sizes = grams[lo:hi], np.array([len(x) for x in grams[lo:hi]])
            begins, flat = np.cumsum(sizes) - sizes, np.concatenate(own)

            def similar(here: int, others: np.ndarray) -> np.ndarray:
                mine = own[here]
                theirs = flat[ragged(begins[others], sizes[others])]
                hit = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                common = np.add.reduceat(hit, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                return rule.links(common, sizes[here], sizes[others])

            points = points_of(flat, np.repeat(np.arange(hi - lo), sizes), hi - lo)
            links += [(int(doc[lo + a]), int(doc[lo + b])) for a, b in _spanning(points, sizes, rule, similar)]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return verify


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, block_bytes: int = 1 << 22,
                   chunk_grams: int = 1 << 22) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    A document's set holds its distinct runs of ``words`` words (cut at blanks, A-Z lower-cased), or its
    whole sequence if it has fewer; documents link from ``percent`` of Jaccard similarity.  ``component_id`` is the
    smallest id reachable by links, its own if none.  Texts that are NULL or have no words link with nothing.  Rows
    with equal ids count as one document; a NULL id sorts before all others.

    Equal sets are merged first, so copies cost nothing further.  Linked sets share an element
    among their first few in a common order.  The rarest shingles of the corpus come first in it, so few sets do; these meet,
    once for all elements that the same sets share, as points in an R-tree over counts per hash group, which leaves pairs that may be similar.
    Their groups then fetch the whole sets and verify them.  A group of over ``chunk_grams`` elements is cut
    into chunks that meet pairwise.  Within a group only links that hold it together are made, never all pairs.
    """
    rule = Rule(words, percent)
    total = text_size(docs)
    texts = docs.select("doc_id", "text")
    blocked = texts.select("*", in_blocks(total, block_bytes))
    profile = stored(texts.mapInArrow(_profile(rule), PROFILE), "set-profile")
    sizes = profile.where("part IS NULL").select("docs", "sizes", "keys").mapInArrow(_unpack, "id long, n_shingles long, set_key long")
    spread = _spread(profile)

    first = sizes.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    firsts = first.select("first", in_blocks(total, block_bytes, "first"))
    parts = 1 + total // (4 * block_bytes)
    asked = blocked.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(_ask(rule, spread, parts), ASK)
    common = asked.groupBy("part").applyInArrow(_shared, ASK)
    near = blocked.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(_send_points(rule, spread, parts), POINTS)
    groups = components(near.groupBy("part").applyInArrow(_candidates(rule), "a long, b long"))
    members = groups.union(groups.select("component", "component").distinct()).toDF("doc", "group")
    elements = members.join(sizes.select(F.col("id").alias("doc"), "n_shingles").dropDuplicates(["doc"]), "doc")
    chunks = elements.groupBy("group").agg((F.lit(1) + F.floor(F.sum("n_shingles") / chunk_grams)).alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    wanted = members.join(chunks, "group").withColumn("chunk", chunk).withColumn("other", other).select(
        "doc", "group", "chunk", F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"),
        in_blocks(total, block_bytes, "doc"),
    )
    sets = blocked.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_fetch(rule), SETS)
    task = F.pmod(F.xxhash64("group", "left", "right"), F.lit(parts))
    linked = components(sets.groupBy(task.alias("task")).applyInArrow(_verify(rule), "a long, b long"))

    no_id = F.lit(NO_ID)
    named = first.join(linked, first["first"] == linked["node"], "left").select(
        F.col("set_key").alias("named_key"), F.coalesce("component", "first").alias("component")
    )
    return (
        sizes.join(named, (sizes["set_key"] == named["named_key"]) & (sizes["n_shingles"] > 0), "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select(F.nullif("id", no_id).alias("doc_id"), "n_shingles", F.nullif("component", no_id).alias("component_id"))
    )
