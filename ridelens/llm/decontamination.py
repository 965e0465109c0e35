"""Finding benchmark passages in training documents through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.blocks import NO_ID
from ridelens.llm.storage import broadcast_if_small, stored
from ridelens.llm.url_rules import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, cut at all ASCII that is neither letter nor digit; NULL has none."""
    parts = F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def phrases(items: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows of ``items`` (``item_id, text``): ``phrase`` (its words) and ``item_ids``.

    A window is ``window`` consecutive words; an item of fewer, but not none, is one window.
    """
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    return (
        items.select("item_id", words(F.col("text")).alias("w"))
        .where(n > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("phrase"))
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positions of ``terms`` in the documents: ``place, pos`` and the columns of ``terms``."""
    return docs.select("place", F.posexplode(words(F.col("text"))).alias("pos", "term")).join(terms, "term")


def _occurrences(array: Column, value: Column) -> Column:
    return F.size(F.filter(array, lambda x: x == value))


def candidates(docs: DataFrame, dealt: DataFrame, items: DataFrame, window: int, slack: int = 0, rarest: int = 3) -> DataFrame:
    """Starts (``place, start, phrase, item_ids``) where the ``rarest`` words of a window all stand as in the window.

    The postings of these words, moved back by their offsets in the window, are intersected.  Frequencies come from
    ``docs`` and postings from ``dealt``, the same rows (``place, text``) spread by ``place``.
    """
    wanted = phrases(items, window)
    terms = stored(wanted.select("phrase", "item_ids", F.posexplode("phrase").alias("offset", "term")), "phrases")
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    frequency = _postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("postings"))
    lookups = broadcast_if_small(
        terms.join(frequency, "term")
        .groupBy("phrase")
        .agg(F.array_sort(F.collect_list(F.struct("postings", "term", "offset"))).alias("rare"), F.first("item_ids").alias("item_ids"))
        .where(F.size("rare") == F.size("phrase"))
        .select(F.monotonically_increasing_id().alias("phrase_id"), "phrase", "item_ids", F.slice("rare", 1, rarest).alias("rare"))
    )
    asked = lookups.select("phrase_id", F.size("phrase").alias("size"), F.size("rare").alias("n"), F.posexplode("rare").alias("nth", "r"))
    starts = F.col("pos") - F.col("offset") + 1
    if slack:
        starts = F.explode(F.sequence(F.col("pos") + 2 - F.col("size") - slack, F.col("pos") + 1))
    return (
        _postings(dealt, asked.select("phrase_id", "size", "n", "nth", "r.term", "r.offset"))
        .select("place", starts.alias("start"), "phrase_id", "n", F.expr("shiftleft(1, nth)").alias("bit"))
        .where("start > 0")
        .groupBy("place", "start", "phrase_id", "n")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = shiftleft(1, n) - 1")
        .join(lookups.select("phrase_id", "phrase", "item_ids"), "phrase_id")
        .select("place", "start", "phrase", "item_ids")
    )


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """``docs`` (``doc_id, text``) with every place where a window of ``items`` occurs.

    Adds ``words`` and ``matches``, an array of ``start`` (from 1), ``length`` and ``item_ids``.
    With ``slack`` above 0 a match is a proximity match: all words of the window, in any order
    and as often as in the window, among ``slack`` words more than it has, at or after ``start``.

    The documents are dealt by id once, and each part holds the postings of its own documents.  Each window is
    looked up by its rarest words, see :func:`candidates`, and what they leave is held against the
    document's words.  The frequencies cover all documents.  Texts that are NULL or have no words match nothing; rows
    that share a ``doc_id`` are each judged by their own text.
    """
    placed = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    dealt = placed.repartition("place")
    found = (
        candidates(placed, dealt, items, window, slack)
        .groupBy("place")
        .agg(F.collect_set(F.struct("start", "phrase", "item_ids")).alias("candidates"))
    )

    def fits(c: Column) -> Column:
        there = F.slice("words", c["start"], F.size(c["phrase"]) + slack)
        if not slack:
            return there == c["phrase"]
        return F.forall(c["phrase"], lambda x: _occurrences(there, x) >= _occurrences(c["phrase"], x))

    matches = F.transform(
        F.filter("candidates", fits),
        lambda c: F.struct(
            c["start"].alias("start"), (F.size(c["phrase"]) + slack).alias("length"), c["item_ids"].alias("item_ids")
        ),
    )
    item_id = items.schema["item_id"].dataType.simpleString()
    empty = F.array().cast(f"array<struct<start:int,length:int,item_ids:array<{item_id}>>>")
    own = [c for c in docs.columns if c not in ("place", "words", "matches")]
    return (
        dealt.join(found, "place", "left")
        .withColumn("words", words(F.col("text")))
        .select(*own, "words", F.coalesce(matches, empty).alias("matches"))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any match), ``longest_hit`` (words of the longest
    match, 0 without any), ``hit_items`` and ``contaminated``.

    See :func:`phrase_matches` for what matches; ``hit_items`` are the distinct ids of the items found.
    """
    found = phrase_matches(docs, items, window)
    inside = F.flatten(
        F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    )
    return (
        found.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_hit", F.size(F.array_distinct(inside)).cast("long"))
        .withColumn("longest_hit", F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)))
        .withColumn("hit_items", F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"]))))
        .withColumn("contaminated", F.col("n_hit") > 0)
        .drop("words", "matches")
    )
