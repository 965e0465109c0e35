"""From raw documents to a training mix: five stages, each over all that the one before kept.

Every stage is a function of ``(spark, docs, tables_dir)``; all but the last return the columns they got.
Texts that are NULL, empty or without a letter leave in the first stage.  An empty table stays
empty throughout.  Rows that share a ``doc_id`` are one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.decontamination import contamination
from ridelens.llm.language import fit_language_model, predict_language
from ridelens.llm.mixing import mix_sources
from ridelens.llm.repeats import byte_rule, cut_repeats
from ridelens.llm.similarity import similar_groups
from ridelens.llm.storage import stored
from ridelens.sources.trips import read_table


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others in one struct, where no name can clash with those that it adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("packed"), *others).alias("others"))


def unpacked(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that :func:`packed` got, some of them replaced."""
    held = {f.name for f in found.schema["others"].dataType}
    own = {c: F.col("others").getField(c) if c in held else F.col(c) for c in columns}
    return found.select([(own | changed)[c].alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages of the labelled documents."""
    return docs.where(~predict_language(F.col("text"), fit_language_model(docs))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id from each group linked by 80 percent of common five-word shingles."""
    groups = similar_groups(docs.select("doc_id", "text"), words=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 150 bytes or more (about 25 words) from documents of smaller id.

    Characters cut in half go too; documents of which only blanks are left are dropped.
    """
    cut = cut_repeats(packed(docs, "doc_id", "text"), byte_rule(150))
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
    changed = {}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns, **changed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no window of ten words of any benchmark item.

    Items of fewer words can be common phrases: they drop a document only if they make up more than half of its words.
    """
    found = contamination(packed(docs, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"), window=10)
    leaked = (F.col("longest_hit") >= 10) | (2 * F.col("n_hit") > F.col("n_words"))
    return unpacked(found.where(~leaked), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned so that the sources reach their target weights; ``copy`` numbers the repeats."""
    mixed = mix_sources(packed(docs, "doc_id", "text", "source"))
    return unpacked(mixed.withColumnRenamed("copy", "__copy"), [*docs.columns, "__copy"]).withColumnRenamed("__copy", "copy")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix from the ``documents`` of a folder of tables, every stage stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
