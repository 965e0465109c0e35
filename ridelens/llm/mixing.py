"""Mixing sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.storage import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(source_rank: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, .. ``cycle``, repeating over sources in their order (rank from 1)."""
    return ((source_rank - 1) % cycle + 1).cast("double")


def source_targets(sizes: DataFrame, max_repeats: float = 3.0, weight=cyclic_weight) -> DataFrame:
    """Target size of every source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  The sum of all sizes is shared by
    ``weight`` of the source's rank in code-point order (NULL last), but no target
    exceeds ``max_repeats`` times its source; the excess goes to the others by weight.

    The shared level is the one at which ``sum(min(cap, level * weight))`` is the total.
    With sources ordered by cap / weight, the level after capping the first k is the rest
    of the total over the rest of the weights, and the true level is the largest of these.
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.select(
        "source", "source_size", weight(F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))).alias("w")
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    every = Window.partitionBy()
    capped_before = Window.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(capped_before), F.lit(0.0))) / (
        F.sum("w").over(every) - F.coalesce(F.sum("w").over(capped_before), F.lit(0.0))
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("w")).alias("target"))
    )


def repetition_plan(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0, weight=cyclic_weight) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id, text, source``).

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies``.  A source's rate is
    its target over its size; each of its documents is taken ``floor(rate)`` times, plus once
    more with the remaining fraction as probability, drawn from a hash of its id, text and
    ``seed``, so that reruns agree.  NULL and empty texts have size 0; a NULL source is a source
    of its own; a source without words has target 0 and takes nothing.
    """
    sized = docs.withColumn("mix_size", word_count(F.col("text")))
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), max_repeats, weight).select(
        F.col("source").alias("mix_source"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
    )
    # Known before the join, so that no text is sent anywhere to meet its source's target.
    targets = broadcast_if_small(targets, "targets")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    return (
        sized.join(targets, sized["source"].eqNullSafe(targets["mix_source"]))
        .withColumn("mix_copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .drop("mix_source")
    )


def mix_sources(docs: DataFrame, max_repeats: float = 3.0, seed: int = 0, weight=cyclic_weight) -> DataFrame:
    """The mixed corpus: every document as often as :func:`repetition_plan` says.

    Keeps the columns of ``docs`` and adds ``copy``, numbered from 1.
    """
    plan = repetition_plan(docs, max_repeats, seed, weight).where("mix_copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))).alias("copy")
    return plan.select(*[plan[c] for c in docs.columns if c != "copy"], copies)
