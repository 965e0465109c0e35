"""The corpus pipeline on small made-up documents, and on odd ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm.anchors import Rolling, as_words, text_bytes
from ridelens.llm.language import fit_language_model
from ridelens.llm.mixing import repetition_plan, source_targets
from ridelens.llm.similarity import similar_groups

CLASHING = ["language", "lang_", "block", "kept", "words", "place", "n_words", "mix_size", "removed", "others", "matches", "a.b"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_corpus() -> list[tuple]:
    """Invented sentences in two languages; some documents are copies, share a passage, hold a benchmark item or are odd."""
    rng = random.Random(8)
    speech = {"xx": ["ka", "lo", "mi", "tu", "en"], "yy": ["ßen", "grü", "ach", "ter", "en"]}
    say = lambda lang, n: " ".join("".join(rng.choices(speech[lang], k=3)) for _ in range(n))
    rows = [(i, say("xx" if i % 3 else "yy", 80), "xx" if i % 3 else "yy", f"s{i % 2}") for i in range(120)]
    shared = say("xx", 70)
    rows += [(200, rows[7][1], "xx", "s0"), (201, shared + " " + say("xx", 60), "xx", "s0"), (202, say("xx", 60) + " " + shared, "xx", "s1")]
    rows += [(203, say("xx", 40) + " " + BENCHMARK + " " + say("xx", 40), "xx", "s1"), (204, None, "xx", None), (205, "", None, "s0"), (206, "12 % 7", "yy", "s0")]
    return [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]


BENCHMARK = "mika loka tumi kalo enmi tuka loen kami mitu enka lolo"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents and a benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(made_up_corpus(), COLUMNS)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", BENCHMARK)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_the_callers_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {"language": {204, 205, 206}, "near duplicates": {200}, "repeated passages": set(), "benchmark leaks": {203}}
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, tables)
        assert got.columns == docs.columns + (["copy"] if name == "mix" else [])
        for r in got.collect():
            assert all(r[c] == f"{c}{r['doc_id']}" for c in CLASHING)
        if name in left:
            gone = {r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in got.select("doc_id").collect()}
            assert gone == left[name], name
            docs = corpus_pipeline.stored(got, "stage")
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert len(texts[202][0]) < 0.7 * len(texts[201][0]) and all(len(t) == n for t, n in texts.values())


def test_the_whole_run_and_an_empty_table(spark, tables, tmp_path):
    got = corpus_pipeline.run(spark, tables)
    ids = {r["doc_id"] for r in got.collect()}
    assert ids and not ids & {200, 203, 204, 205, 206}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_language_is_learned_despite_one_very_common_text(spark):
    rows = [("xx", f"lomi katu enlo {i}" * 9) for i in range(60)]
    rows += [("yy", "".join(random.Random(i).choices("grüßach ", k=300))) for i in range(60)]
    common = spark.range(40_000).select(F.lit("yy").alias("lang"), F.lit("immer gleich " * 5).alias("text"))
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string").unionByName(common))
    assert set(model.dictionaries) == {"xx", "yy"} and len(model.dictionaries["yy"]) > 5000


def thue_morse(n: int) -> str:
    """A pattern that a polynomial hash modulo a power of two can't tell from its mirror image."""
    return "".join("ab"[bin(i).count("1") % 2] for i in range(n))


def test_patterned_long_words_are_told_apart(spark):
    one = thue_morse(4096)
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = as_words(*text_bytes(pa.chunked_array([[one, other, one]])), Rolling()).word_hash
    assert hashes[0] == hashes[2] != hashes[1]
    docs = spark.createDataFrame([(1, f"x y z {one}"), (2, f"x y z {other}"), (3, f"x y z {one}")], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(docs, words=4, percent=85).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def plain_targets(sizes: dict[str | None, int], most: float = 3.0) -> dict[str | None, float]:
    """Share everything by weight, cap, and share the excess again until no source is above its cap."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(sizes)
    left = float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(3)
    for _ in range(3):
        sizes = {s: rng.choice([1, 10, 1000, 50_000]) for s in [None, "", "a", "B", "é", "z", "zz", "q"]}
        df = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        assert got == pytest.approx(plain_targets(sizes), rel=1e-9)


def test_mixing_sends_no_text_by_source(spark, tables):
    plan = repetition_plan(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "hashpartitioning(source" not in text


