"""Token counts of texts: lengths of frequent pieces are looked up, only rare pieces are encoded.

Byte-level BPE cuts a text into pieces (words, numbers, signs, white space) and encodes each by itself, so a
text has as many tokens as its pieces together.  The lengths of the most frequent pieces are broadcast; every worker
encodes other pieces when it first meets them and remembers them.  Pieces are never shuffled.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family cut a text into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII characters alone, in half the time.
ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
LONGEST_REMEMBERED = 64
# The vocabulary spells every byte as a character: printable ones as themselves, the others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def pieces_of(text: str) -> list[str]:
    """The pieces of a text without special strings, in order."""
    return (ASCII_PIECE if text.isascii() else PIECE).findall(text)


class PieceLengths(dict):
    """Tokens of each piece: the frequent ones from the start, others when first asked for.

    At most ``room`` others are remembered at a time.
    """

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer, room: int = 1 << 19):
        super().__init__(frequent)
        self.frequent, self.encode, self.most = frequent, tokenizer.model.tokenize, len(frequent) + room

    def __missing__(self, piece: str) -> int:
        length = len(self.encode(piece.encode().decode("latin-1").translate(BYTE_LETTERS)))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.clear()
                self.update(self.frequent)
            self[piece] = length
        return length


def _special_strings(tokenizer_json: str) -> list[str]:
    """The tokenizer's special strings; an error if it isn't plain byte-level BPE."""
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    odd = any(t.get(flag) for t in added for flag in ("single_word", "lstrip", "rstrip"))
    if not plain or odd or spec.get("normalizer") or spec["model"].get("type") != "BPE":
        raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")
    return [t["content"] for t in added]


@lru_cache(maxsize=2)
def _text_length(tokenizer_json: str, frequent: tuple[tuple[str, ...], tuple[int, ...]]) -> Callable[[str | None], int]:
    """The function that counts a text's tokens; kept by a worker from task to task."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths = PieceLengths(dict(zip(*frequent)), tokenizer)
    special = sorted(_special_strings(tokenizer_json), key=len, reverse=True)
    cut = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(text: str | None) -> int:
        if not text:
            return 0
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            # Characters newer than the Unicode tables: only the library itself knows how it cuts these.
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        parts = cut.split(text) if cut else [text]
        return len(parts) - 1 + sum(sum(map(lengths.__getitem__, pieces_of(part))) for part in parts)

    return count


def frequent_pieces(docs: DataFrame, text: str = "text", pieces: int = 1 << 17, sample_docs: int = 4000) -> list[str]:
    """About the ``pieces`` most frequent pieces of a random sample of ``sample_docs`` documents.

    The sample only decides which lengths are at hand; counts are the same whatever it holds.
    """
    total = docs.count()
    if not total:
        return []
    tasks = 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(p for p in pieces_of(value.as_py() or "") if len(p) <= LONGEST_REMEMBERED)
        top = found.most_common(pieces)
        yield pa.RecordBatch.from_pydict({"piece": [[p for p, _ in top]], "n": pa.array([[n for _, n in top]], pa.list_(pa.int64()))})

    sample = docs.select(text).sample(min(1.0, sample_docs / total), seed=1).repartition(tasks)
    merged = Counter()
    for row in sample.mapInArrow(count, "piece array<string>, n array<long>").collect():
        merged.update(dict(zip(row["piece"], row["n"])))
    return [p for p, _ in merged.most_common(pieces)]


def token_counter(docs: DataFrame, tokenizer_file: str, text: str = "text", pieces: int = 1 << 17) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens under the tokenizer in ``tokenizer_file``.

    Counts equal those of the ``tokenizers`` library without begin, end or added special tokens, truncation or
    padding; a special string inside a text is one token.  NULL and empty texts have none.  Lengths of the ``pieces``
    most frequent pieces of ``docs`` are broadcast.  The file is read where this is called, not by the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    _special_strings(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    known = frequent_pieces(docs, text, pieces)
    lengths = [len(e.ids) for e in tokenizer.encode_batch(known, add_special_tokens=False)]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, (tuple(known), tuple(lengths))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _text_length(*shared.value)
        for texts in batches:
            yield texts.map(count).astype("int64")

    return n_tokens
