"""Corpus operators on small made-up rows, against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from ridelens.llm.block_labeller import MARK, _compose, features, train_labeller
from ridelens.llm.components import components
from ridelens.llm.decontamination import candidates, contamination, phrase_matches
from ridelens.llm.extraction import fit_page_labeller, main_text
from ridelens.llm.fluency import score_fluency
from ridelens.llm.language import fit_language_model, predict_language
from ridelens.llm.mixing import mix_sources, repetition_plan
from ridelens.llm.nearest import top_k
from ridelens.llm.page_blocks import Block, page_blocks
from ridelens.llm.repeats import byte_rule, cut_repeats, word_rule
from ridelens.llm.similarity import similar_groups
from ridelens.llm.url_rules import host_path_rules, judge_urls
from ridelens.llm.window_index import RunLengthIndex, WaveletIndex
from tests.llm import plain
from tests.llm.hand_written_pages import PAGES

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def made_up_documents(seed: int = 5) -> list[tuple]:
    """Invented documents with copies, edited copies, shared passages, loops, and NULL, empty and blank texts."""
    rng = random.Random(seed)
    words = ["the", "of", "Und", "é", "tion"] + ["".join(rng.choices("abcdeö", k=6)) for _ in range(400)]
    say = lambda n: rng.choices(words, k=n)
    texts = [" ".join(say(rng.randint(1, 160))) for _ in range(40)]
    passage = " ".join(say(60))
    for i in range(12):
        edited = texts[i].split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        texts += [texts[i], " ".join(edited), f"{texts[i + 12]}\n{passage}\t{' '.join(say(9))}"]
    texts += ["x " * 300, "loop loop loop " * 20, "ab" * 9000, None, "", " \n ", "one", "One", "one two three"]
    rng.shuffle(texts)
    return [(i * 7 - 50, t, f"s{i % 3}" if i % 11 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_byte_repeats_match_brute_force(docs, rows, none):
    for block in (1 << 22, 2000):
        cut = cut_repeats(docs, byte_rule(50), block_bytes=block, shard_bytes=block)
        got = {r["doc_id"]: (r["n_symbols"], r["n_removed"], len(r["removed"]), plain.sha(bytes(r["kept"]))) for r in cut.collect()}
        assert got == plain.repeated_bytes([r[:2] for r in rows])
    assert cut.columns[:3] == docs.columns
    assert cut_repeats(none, byte_rule(50)).count() == 0


def test_word_repeats_match_brute_force(docs, rows):
    for block in (1 << 22, 2000):
        cut = cut_repeats(docs, word_rule(20), block_bytes=block, shard_bytes=block)
        got = {r["doc_id"]: (r["n_symbols"], r["n_removed"], plain.sha(bytes(r["kept"]))) for r in cut.collect()}
        assert got == plain.repeated_words([r[:2] for r in rows])


def test_rows_of_one_id_do_not_repeat_each_other(spark):
    df = spark.createDataFrame([(1, "a" * 80, 0), (1, "a" * 80, 1), (None, "b" * 80, 2)], "doc_id long, text string, kept int")
    assert [r["n_removed"] for r in cut_repeats(df, byte_rule(50)).collect()] == [0, 0, 0]


@pytest.mark.parametrize("kind", [RunLengthIndex, WaveletIndex])
@pytest.mark.parametrize("length,letters", [(5, 2), (20, 3), (6, 1), (9, 900)])
def test_index_finds_first_occurrence_of_every_window(kind, length, letters):
    rng = np.random.default_rng(length)
    base = rng.integers(1, letters + 1, 300)
    pieces = [base[a : a + length + rng.integers(0, 30)] for a in rng.integers(0, 250, 50)]
    at, first = kind(np.concatenate(pieces), np.array([len(p) for p in pieces]), length).first_occurrences()
    seen, expected, begin = {}, {}, 0
    for piece in pieces:
        for i in range(len(piece) - length + 1):
            expected[begin + i] = seen.setdefault(tuple(piece[i : i + length]), begin + i)
        begin += len(piece) + 1
    assert dict(zip(at.tolist(), first.tolist())) == expected


def test_similar_groups_match_all_pairs(docs, rows, none):
    for words, percent, chunk in ((4, 85, 1 << 22), (5, 80, 200)):
        got = similar_groups(docs, words, percent, chunk_grams=chunk).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain.similar_components(
            [r[:2] for r in rows], words, percent
        )
    assert similar_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 77), (5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 77}


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(1)
    vectors = [(i, [round(rng.gauss(0, 1), 1) for _ in range(6)]) for i in range(0, 900, 4)]
    vectors += [(1, None), (2, [1.0, None] * 3), (3, [math.nan] * 6), (300_000, [math.inf] * 6), (700, [1.0, 2.0]), (5, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").dropDuplicates(["vec_id"]).cache()
    expected = plain.top_k([tuple(r) for r in df.collect()])
    for block in (16384, 60):
        got = top_k(df, df.where("vec_id % 100 = 0"), k=10, pivots=4, block_rows=block, query_rows=5)
        assert sorted(map(tuple, got.collect())) == expected


def test_url_verdicts_match_rules(spark):
    urls = [None, "", "nowhere", "http://a.NET/x", "http://a.net", "https://m.example.net/en/1?q=://x/", "http://example.net/english/",
            "http://notexample.com/de/", "http://de.example.com/de/?a", "x://example.com/DE/", "http://org/fr/#a", "http://a.b.org/fr/x",
            "http://xnet/", "http://a.b.org/fr/x", "ftp://example.net/en/\nline"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(df.withColumn("rule", F.lit("mine")), host_path_rules(spark, RULES)).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {
        i: plain.url_verdict(u, RULES) for i, u in enumerate(urls)
    }
    assert judge_urls(df.where("false"), host_path_rules(spark, RULES)).count() == 0


def test_contamination_matches_brute_force(spark, docs, rows, none):
    items = [(1, rows[3][1]), (1, "other words"), (2, "the of"), (3, None), (4, "!!"), (None, rows[8][1]), (6, rows[3][1])]
    items = [(i, t) for i, t in items if i is not None]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination(docs, bench).collect():
        n_words, n_hit, n_items, digest = plain.contamination([r[:2]], items)[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], len(r["hit_items"])) == (n_words, n_hit, n_items)
        assert plain.sha(",".join(sorted(map(str, r["hit_items"]))).encode()) == digest and r["contaminated"] == (n_hit > 0)
    assert contamination(none, bench).count() == 0
    assert contamination(docs, bench.where("false")).where("contaminated").count() == 0


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, scratch):
    long_item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, "true or false"), (2, long_item)], "item_id long, text string")
    bench.write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["whether it is true or false nobody in the town could say", "True or false?", f"{'so ' * 90}{long_item}", "clean", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_benchmark_leaks(spark, df, scratch).collect()) == [0, 3, 4]


def test_one_repeated_word_gives_no_candidates(spark):
    df = spark.createDataFrame([(1, "rare " * 500 + "big fox"), (2, "big rare fox"), (3, "fox " * 600 + "big " * 600)], "place long, text string")
    bench = spark.createDataFrame([(7, "big rare fox")], "item_id long, text string")
    got = candidates(df, df.repartition("place"), bench, window=10).collect()
    assert [(r["place"], r["start"], r["item_ids"]) for r in got] == [(2, 1, [7])]


def test_proximity_match_allows_other_order_and_words_between(spark):
    df = spark.createDataFrame([(1, "x red big old fox y"), (2, "red fox"), (3, "red red big")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "fox big red")], "item_id long, text string")
    got = phrase_matches(df, bench, window=10, slack=1).where(F.size("matches") > 0).collect()
    assert [(r["doc_id"], [m["start"] for m in r["matches"]]) for r in got] == [(1, [2])]


def test_mix_meets_targets_and_agrees_with_itself(spark, docs, none):
    rng = random.Random(2)
    made = [(i, "w " * rng.randint(1, 20), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(6000)]
    df = spark.createDataFrame(made, "doc_id long, text string, source string")
    plan = repetition_plan(df).collect()
    target = {r["source"]: r["mix_target"] for r in plan}
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["mix_copies"] * r["mix_size"]
        assert r["mix_target"] <= 3 * r["mix_source_size"] + 1e-6 and r["mix_copies"] <= 3
    assert math.isclose(sum(target.values()), sum(r["mix_size"] for r in plan))
    assert all(abs(taken[s] / target[s] - 1) < 0.1 for s in target)
    assert mix_sources(df).count() == sum(r["mix_copies"] for r in plan) == mix_sources(df.repartition(5)).count()
    assert repetition_plan(docs).count() == docs.count() and mix_sources(none).count() == 0


def test_language_of_held_out_sentences(spark):
    rng = random.Random(3)
    speech = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["ßen", "grü", "ach", "ter"], "zz": ["ção", "nha", "que", "lhe"]}
    say = lambda lang: " ".join("".join(rng.choices(speech[lang], k=3)) for _ in range(60))
    known = spark.createDataFrame([(lang, say(lang)) for lang in speech for _ in range(30)] + [("xx", None), (None, "a")], "lang string, text string")
    model = fit_language_model(known)
    asked = [(lang, say(lang)) for lang in speech for _ in range(10)] + [("und", t) for t in (None, "", "12 %")]
    got = spark.createDataFrame(asked, "lang string, text string").select("lang", predict_language(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 and r["p"]["rejected"] == (r["lang"] == "und") for r in got)


def test_texts_in_no_learned_language_are_rejected(spark):
    rng = random.Random(4)
    # Syllables and letters made up for the test.
    speech = {"xx": ["ka", "lo", "mi", "tu", "en"], "yy": ["ßen", "grü", "ach", "ter", "en"], "zz": ["ção", "nha", "que", "lhe", "en"],
              "other": ["vor", "sky", "wib", "dja", "en"], "letters": list("abcdefghijklmnopqrstuvwxyz")}
    say = lambda lang, n: " ".join("".join(rng.choices(speech[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(lang, say(lang, 90)) for lang in ("xx", "yy", "zz") for _ in range(40)], "lang string, text string")
    model = fit_language_model(known)
    asked = [(lang, say(lang, n)) for lang in speech for n in (25, 60, 200, 1500) for _ in range(10)]
    asked += [("mixed", " ".join(say(lang, 5) for _ in range(20) for lang in ("xx", "yy", "zz"))) for _ in range(10)]
    got = spark.createDataFrame(asked, "lang string, text string").select("lang", predict_language(F.col("text"), model).alias("p")).collect()
    rejected = Counter(r["lang"] for r in got if r["p"]["rejected"])
    assert max(rejected[lang] for lang in ("xx", "yy", "zz")) <= 1, rejected
    assert min(rejected["other"], rejected["letters"]) >= 38 and rejected["mixed"] >= 9, rejected


def test_fluency_matches_counts(spark, rows, docs, none):
    texts = {r[0]: plain.BLANK_CUT.findall(r[1] or "") for r in rows}
    grams = {i: Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for i, w in texts.items()}
    everywhere = sum(grams.values(), Counter())
    total = sum(map(len, texts.values()))

    def log_score(w, i, own):
        count = lambda gram: everywhere[gram] - own[gram]
        for n in range(min(3, i + 1), 0, -1):
            gram, tried = tuple(w[i - n + 1 : i + 1]), min(3, i + 1) - n
            if n == 1 or count(gram):
                return math.log(0.4**tried * (count(gram) / count(gram[:-1]) if n > 1 else max(1, count(gram)) / total))

    for r in score_fluency(docs, order=3, block_bytes=3000).collect():
        w = texts[r["doc_id"]]
        assert r["n_words"] == len(w)
        assert math.isclose(r["log_score"], sum(log_score(w, i, grams[r["doc_id"]]) for i in range(len(w))), abs_tol=1e-6)
    assert score_fluency(none).count() == 0


def test_main_text_of_composed_pages(spark):
    rng = np.random.default_rng(123)
    words = ["alpha", "beta", "gamma", "delta", "und"]
    made = [_compose(rng, words) for _ in range(80)]
    truth = ["\n\n".join(b.text.replace(MARK, "") for b in page_blocks(p) if MARK in b.text) for p in made]
    df = spark.createDataFrame([(i, p.replace(MARK, "")) for i, p in enumerate(made)] + [(80, None), (81, "")], "page_id long, html string")
    got = dict(df.select("page_id", main_text(F.col("html"), fit_page_labeller(df))).collect())
    assert sum(got[i] == t for i, t in enumerate(truth)) >= 60 and got[80] == got[81] == ""


def test_main_text_of_pages_written_by_hand():
    read = [page_blocks(page) for page in PAGES]
    speech = [w.strip("+") for blocks in read for b in blocks for w in b.text.split()]
    chosen = train_labeller(speech).label([[Block(b.text.lstrip("+"), b.names, b.linked) for b in blocks] for blocks in read])
    right = [keep == b.text.startswith("+") for blocks, kept in zip(read, chosen) for b, keep in zip(blocks, kept)]
    assert len(PAGES) >= 20 and sum(right) >= 0.9 * len(right)


def test_blocks_of_broken_markup():
    html = "<head><title>no</title></head><p><b>A&amp;B<br>c<p>d\n e<script>var t='</p>'</script><ul><li>f<li>g</ul><div id='x'>h"
    assert [b.text for b in page_blocks(html)] == ["A&B c", "d e", "f", "g", "h"]


@pytest.mark.parametrize("start", ["<p>", "", "<img src='x'>", "<b>", "<noscript><i>no</i></noscript><div>"])
def test_head_without_end_tag_hides_no_text(start):
    assert [b.text for b in page_blocks(f"<html><head> <meta x><title>no</title>\n{start}article")] == ["article"]


def test_all_words_of_a_block_count():
    same, other = (page_blocks("<p>" + "start " * 60 + end * 60)[0] for end in ("start ", "later "))
    assert np.abs(features(same) - features(other)).max() > 0.4
