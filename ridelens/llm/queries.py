"""The corpus operators applied to a folder of tables, each as a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.decontamination import contamination
from ridelens.llm.extraction import fit_page_labeller, main_text
from ridelens.llm.fluency import score_fluency
from ridelens.llm.hard_negatives import hard_negatives
from ridelens.llm.language import fit_language_model, predict_language
from ridelens.llm.mixing import repetition_plan
from ridelens.llm.nearest import top_k
from ridelens.llm.repeats import byte_rule, cut_repeats, word_rule
from ridelens.llm.similarity import similar_groups
from ridelens.llm.token_counts import token_counter
from ridelens.llm.url_rules import host_path_rules, judge_urls
from ridelens.llm.whitening import fit_whitening, whiten
from ridelens.sources.trips import read_table

# Hosts and path prefixes with the verdict for their urls.
URL_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector id, the ten other vectors of highest integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def is_held_out() -> Column:
    """A third of the documents, by checksum of the id, on which no classifier is fitted."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from dictionaries fitted on the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, host_path_rules(spark, URL_RULES)).drop("url")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return repetition_plan(docs, max_repeats=3.0).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words covered by ten-word windows of benchmark items, and those items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), window=10)
    names = F.array_sort(F.transform("hit_items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of documents with smaller ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, byte_rule(50)).select(
        "doc_id",
        F.col("n_symbols").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occurred earlier."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, word_rule(20)).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stupid-backoff score of every document under trigram counts of the whole corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_fluency(docs, order=3).drop("text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent of common four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"), words=4, percent=85)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts, comments and the like."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = main_text(F.col("html"), fit_page_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 512 tokens.

    ``tokenizer`` is a file of the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_tokens = token_counter(docs, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 32 leading components of all vectors, each scaled to variance 1."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=32, scale=64, shift=1_000_000)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = vectors.select("vec_id", whiten(F.col("embedding"), model).alias("w"))
    return rows.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after the label of every seventh was made wrong on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
