"""Which pieces of text the index for repeated passages has to hold."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.blocks import column_of, shared_numbers
from ridelens.llm.repeats import _first_places, _report, _send, byte_rule
from ridelens.llm.window_index import RunLengthIndex


@pytest.mark.parametrize(("shared", "repeated"), [(48, 0), (60, 11)])
def test_only_pieces_with_repeated_windows_are_indexed(shared, repeated):
    """Made-up texts that share a string of 48 bytes, too short to be cut, or of 60."""
    indexed = []

    class Noted(RunLengthIndex):
        def __init__(self, codes, sizes, length):
            indexed.append(len(codes))
            super().__init__(codes, sizes, length)

    letters = np.random.default_rng(5).integers(97, 123, (21, 400)).astype(np.uint8)
    phrase = letters[20, :shared].tobytes().decode()
    around = [(row.tobytes().decode(), chr(65 + i)) for i, row in enumerate(letters[:20])]
    texts = [text + own + phrase + own + text[::-1] for text, own in around]
    docs = pa.table({"doc_id": range(20), "text": texts, "block": [0] * 20})
    rule = replace(byte_rule(50), index=Noted)
    sent = _send(rule, 1)(docs, shared_numbers(_report(rule, 1)(docs)))
    answers = _first_places(rule)(sent)
    assert column_of(answers, "repeated", np.uint8).sum() == 19 * repeated
    assert sum(indexed) < 20 * 200 if repeated else not indexed
