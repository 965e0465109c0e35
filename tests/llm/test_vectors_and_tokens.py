"""Whitening, hard negatives and token counts on small made-up rows, against plain versions of the same definition."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.hard_negatives import hard_negatives, residues
from ridelens.llm.token_counts import PieceLengths, pieces_of, token_counter
from ridelens.llm.whitening import fit_whitening, leading_components, whiten

VECTORS = "vec_id long, embedding array<float>, label string, rank int"


def made_up_vectors(n: int = 300, dim: int = 12, seed: int = 3) -> list[tuple]:
    """Invented vectors in a few directions with copies, and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dim))
    x = (centres[rng.integers(0, 4, n)] + rng.normal(size=(n, dim)) * np.linspace(0.2, 1, dim)).astype("float32")
    x[n // 2 : n // 2 + 20] = x[0]
    rows = [(i, v.tolist(), f"s{rng.integers(0, 3)}", 0) for i, v in enumerate(x)]
    bad = [None, [None] + [1.0] * (dim - 1), [math.nan] * dim, [math.inf] * dim, [1.0], [], [3e38] * dim]
    return rows + [(1000 + i, v, "s0", 0) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def rows():
    return made_up_vectors()


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, VECTORS).repartition(3).cache()


def whole(rows, scale):
    """Vectors of the usual length as whole numbers."""
    fit = [r for r in rows if r[0] < 1000]
    return [r[0] for r in fit], np.array([[math.floor(scale * c) for c in r[1]] for r in fit], np.int64)


@pytest.mark.parametrize("components", [3, 12, 50])
def test_whitening_matches_eigenvectors_of_the_covariance(vectors, rows, components):
    model = fit_whitening(vectors, components=components, scale=64, shift=1_000_000)
    ids, x = whole(rows, 64)
    x += 1_000_000
    n, k = len(x), min(components, 12)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    got = {r["vec_id"]: r["w"] for r in vectors.select("vec_id", whiten(F.col("embedding"), model).alias("w")).collect()}
    assert len(got) == len(rows) and all((got[r[0]] is None) == (r[0] >= 1000) for r in rows)
    want = centred @ directions / np.sqrt(variances)
    found = np.array([got[i]["whitened"] for i in ids])
    np.testing.assert_allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    np.testing.assert_allclose(model.explained, variances / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert model.identity_error < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    assert [int(got[i]["deviation"]) for i in ids] == [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]


def test_whitening_of_vectors_without_variance(spark, vectors):
    none = vectors.where("false")
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>")
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert none.select(whiten(F.col("embedding"), fit_whitening(none))).collect() == []
    assert {tuple(r[0]["whitened"]) for r in equal.select(whiten(F.col("embedding"), fit_whitening(equal))).collect()} == {()}
    model = fit_whitening(line)
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1)


@pytest.mark.parametrize("spectrum", [np.geomspace(1, 1e-6, 60), np.ones(60), np.repeat([5.0, 1, 0], 20), np.linspace(1, 0.9, 60)])
def test_components_are_certified_whatever_the_spectrum(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(60, 60)))[0]
    matrix = turn * spectrum @ turn.T
    values, q = leading_components(lambda x: matrix @ x, 60, 10)
    np.testing.assert_allclose(values, np.sort(spectrum)[::-1][:10], atol=1e-12 * spectrum.max())
    np.testing.assert_allclose(matrix @ q, q * values, atol=1e-12 * spectrum.max())
    np.testing.assert_allclose(q.T @ q, np.eye(10), atol=1e-12)


@pytest.mark.parametrize("size", [3, 1 << 10, 1 << 20, 1 << 26])
@pytest.mark.parametrize("dim", [1, 64, 200])
def test_scores_from_remainders_are_exact(size, dim):
    rng = np.random.default_rng(dim)
    a, b = rng.integers(-size, size + 1, (9, dim)), rng.integers(-size, size + 1, (7, dim))
    a[0], b[0], b[1] = size, size, -size
    x, y = residues(a, b)
    assert (x.products(y, slice(0, 9), slice(0, 7)) == a @ b.T).all()


def plain_negatives(rows, anchors, k=5, percent=80):
    ids, x = whole(rows, 256)
    labels, out = {r[0]: r[2] for r in rows}, []
    for a in (i for i in ids if anchors(i)):
        score = {i: int(x[ids.index(a)] @ v) for i, v in zip(ids, x) if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            near = [i for i in order if labels[i] != labels[a] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 26, 2000])
def test_hard_negatives_match_brute_force(vectors, rows, block_bytes):
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_bytes=block_bytes)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_hard_negatives_of_repeated_and_missing_rows(spark, vectors, rows):
    assert hard_negatives(vectors.where("false"), F.lit(True)).collect() == []
    odd = [(None, [1.0] * 12, "s0", 0), (5000, [1.0] * 12, None, 0)]
    again = vectors.unionByName(vectors).unionByName(spark.createDataFrame(odd, VECTORS))
    got = hard_negatives(again, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 50 == 0)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str | None]:
    """Invented texts of letters, digits, signs and white space in odd orders."""
    rng = random.Random(4)
    signs = ["a", "Zo", "'s", "'", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "7", "½", "²", "Ⅷ", "一", "é", "é", "_", "!", "\x00", "🙂", "꟎", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000)]
    return texts + [None, "", " ", "ab" * 20000, "the cat " * 5000, "<|endoftext|>" * 3]


def test_token_counts_equal_the_library(spark, tokenizer_file):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    n_tokens = token_counter(docs, tokenizer_file, pieces=20)
    want = [len(e.ids) for e in Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = docs.select("doc_id", n_tokens("text").alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in got] == want
    none = docs.where("false")
    assert none.select(token_counter(none, tokenizer_file)("text")).collect() == []


def test_other_tokenizers_are_refused(spark, tokenizer_file):
    words = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        token_counter(spark.createDataFrame([("a",)], "text string"), words)


def test_remembered_pieces_stay_bounded(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    lengths = PieceLengths({" the": 1}, tokenizer, room=10)
    for piece in pieces_of(" ".join(f"word{'xyz'[i % 3] * i}" for i in range(100))):
        assert lengths[piece] == len(tokenizer.encode(piece, add_special_tokens=False).ids)
        assert len(lengths) <= 11 and " the" in lengths
