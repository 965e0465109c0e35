"""The order in which documents offer their shingles when they look for similar ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.blocks import arrays_of
from ridelens.llm.similarity import CELLS, PROFILE, Rule, Sets, _ask, _profile, _send_points, _shared, _spread


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_documents_that_only_share_a_phrase_do_not_meet(spark, words, percent):
    """Made-up texts of 40 words of their own; every eighth also holds a phrase that few others have."""
    phrase = " ".join(f"common{i}" for i in range(words + 3))
    texts = [" ".join(f"own{doc}x{i}" for i in range(40)) + (f" {phrase}" if doc % 8 == 0 else "") for doc in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rule = Rule(words, percent)
    spread = _spread(docs.mapInArrow(_profile(rule), PROFILE))
    sets = Sets(pa.table({"doc_id": range(80), "text": texts}), rule, spread)
    offered = [sets.grams[a : a + n] for a, n in zip(sets.begins, rule.prefix(sets.sizes))]
    assert min(map(len, offered)) >= 6
    assert np.unique(np.concatenate(offered), return_counts=True)[1].max() == 1


def test_near_copies_meet_once_however_many_shingles_they_share():
    """Made-up texts of 300 words: two near copies in different blocks, and one that resembles nothing."""
    rule, spread, parts = Rule(5, 80), np.zeros(CELLS, np.uint8), 64
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words), " ".join([*words[:-1], "end"]), " ".join(f"other{i}" for i in range(300))]
    blocks = [pa.table({"doc_id": [i], "text": [text], "block": [i]}) for i, text in enumerate(texts)]
    asked = pa.concat_tables([_ask(rule, spread, parts)(docs, pa.table({"first": docs["doc_id"]})) for docs in blocks])
    ranges = [asked.filter(pa.array(asked["part"].to_numpy() == part)) for part in np.unique(asked["part"].to_numpy())]
    common = pa.concat_tables([_shared(table) for table in ranges])
    sent = pa.concat_tables(
        [_send_points(rule, spread, parts)(docs, common.filter(pa.array(common["block"].to_numpy() == i))) for i, docs in enumerate(blocks)]
    )
    assert np.concatenate(arrays_of(sent, "docs", np.int64)).tolist() == [0, 1]
    assert len(set(sent["part"].to_pylist())) == 1
