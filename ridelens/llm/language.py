"""Language identification by compression.

A text is compressed once per language, each time with a Zstandard dictionary of raw text
in that language; the language whose dictionary makes it smallest wins.  A text in none of the languages is
made about equally small by several of them; labelled texts show how far the winner is ahead otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Text lengths in bytes at which scores are compared with those of labelled texts.
LENGTHS = (16, 32, 64, 128, 256, 512, 1024, 2048, 4096)
# Lower-case ASCII letters and all bytes of longer characters stay, the rest becomes a space.
_LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, and how texts are cut and compressed.

    ``least_scores`` has, per language, text lengths in bytes with the least score of a text in that language.
    """

    dictionaries: dict[str, bytes]
    level: int = 6
    chunk_bytes: int = 4096
    least_scores: dict[str, dict[int, float]] = field(default_factory=dict)

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        """A compressor per language, its dictionary digested once."""
        made = {}
        for lang, raw in self.dictionaries.items():
            data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=self.level)
            made[lang] = zstandard.ZstdCompressor(
                level=self.level, dict_data=data, write_content_size=False, write_dict_id=False
            )
        return made

    def winner(self, raw: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
        """The language that makes ``raw`` smallest, and its relative saving over the runner-up."""
        chunks = [raw[i : i + self.chunk_bytes] for i in range(0, len(raw), self.chunk_bytes)]
        sizes = sorted((sum(len(c.compress(x)) for x in chunks), lang) for lang, c in compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    def least_score(self, lang: str, length: int) -> float:
        """Scores below this are too low for a text of ``length`` bytes in ``lang``; 0 if it is too short to tell."""
        known = self.least_scores.get(lang)
        return float(np.interp(np.log(length), np.log(list(known)), list(known.values()), left=0.0)) if known else 0.0


def normalised(text: str) -> bytes:
    """Lower-cased UTF-8 with digits, marks and blanks of ASCII as spaces."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY)


def _least_scores(model: LanguageModel, texts: list[tuple[str, bytes]], lost: float) -> dict[str, dict[int, float]]:
    """Per language and length, the score that a share ``lost`` of ``texts`` (language, text) stays below.

    Every text counts at each length, cut to it or continued by the next texts of its language.  The lowest
    of a few texts says little about the lowest of many, so a third of the median is the most.
    """
    compressors = model.compressors()
    joined: dict[str, bytes] = {}
    starts = []
    for lang, raw in texts:
        starts.append((lang, len(joined.setdefault(lang, b""))))
        joined[lang] += raw + b" "
    scores: dict[str, dict[int, list[float]]] = {}
    for lang, start in starts:
        for length in (n for n in LENGTHS if start + n <= len(joined[lang])):
            found, score = model.winner(joined[lang][start : start + length], compressors)
            scores.setdefault(lang, {}).setdefault(length, []).append(score if found == lang else 0.0)
    return {
        lang: {n: float(min(np.quantile(x, lost), np.median(x) / 3)) for n, x in sorted(by.items())}
        for lang, by in scores.items()
    }


def fit_language_model(
    labelled: DataFrame,
    sample_docs: int = 200,
    doc_bytes: int = 2000,
    dictionary_bytes: int = 65536,
    lost: float = 0.01,
    **options,
) -> LanguageModel:
    """Dictionaries and least scores from ``labelled`` (``text, lang``).

    The sample is bounded: about ``sample_docs`` different texts per language, chosen by hash, of which the
    first ``doc_bytes`` bytes fill up to ``dictionary_bytes``.  Every fourth text, and those for which there is
    no room, stay out of the dictionaries; the least scores are set so that about a share ``lost`` of them
    would be rejected.  Rows with NULL text or lang don't count.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    order = F.xxhash64("text")
    counts = {r["lang"]: max(1, r["n"]) for r in known.groupBy("lang").agg(F.approx_count_distinct(order).alias("n")).collect()}
    if not counts:
        return LanguageModel({}, **options)
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    rows = (
        known.where(F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53)) < rates[F.col("lang")])
        .select("lang", order.alias("h"), F.substring("text", 1, max(doc_bytes, LENGTHS[-1])).alias("text"))
        .distinct()
        .collect()
    )
    filled: dict[str, bytes] = {}
    left_out = []
    for i, row in enumerate(sorted(rows, key=lambda r: (r["lang"], r["h"]))):
        have, raw = filled.get(row["lang"], b""), normalised(row["text"])
        if len(have) < 8 or (i % 4 and len(have) < dictionary_bytes):
            filled[row["lang"]] = (have + raw[:doc_bytes] + b" ")[:dictionary_bytes]
        else:
            left_out.append((row["lang"], raw))
    model = LanguageModel({lang: raw for lang, raw in sorted(filled.items()) if len(raw) >= 8}, **options)
    return replace(model, least_scores=_least_scores(model, left_out, lost))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score, rejected`` for a text column.

    The whole text counts: it is cut into chunks, so that the dictionary and not the text's own beginning
    explains each, and their compressed sizes are summed.  ``score`` is the winner's relative
    saving over the runner-up (0 to 1).  ``rejected`` holds for texts that are NULL or have no letter
    (language ``und``), and for texts whose score is lower than labelled texts of that language and
    length have: they are in another language, in several, or in none.  Texts of a few words can tie by
    chance in any language, so there the least score is near 0 and most keep their best guess.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        by_lang = model.compressors()
        out = []
        for value in texts:
            if not by_lang or value is None or not any(map(str.isalpha, value)):
                out.append((UNDETERMINED, 0.0, True))
                continue
            raw = normalised(value)
            lang, score = model.winner(raw, by_lang)
            out.append((lang, score, score < model.least_score(lang, len(raw))))
        return pd.DataFrame(out, columns=["lang", "score", "rejected"])

    return predict(text)
