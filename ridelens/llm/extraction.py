"""Main text of web pages, chosen block by block with a recurrent labeller."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.block_labeller import Labeller, train_labeller
from ridelens.llm.page_blocks import page_blocks


def fit_page_labeller(pages: DataFrame, sample_pages: int = 100, page_chars: int = 20000) -> Labeller:
    """A labeller trained on composed pages that speak in the words of ``pages`` (``html``).

    The words come from a bounded sample: the first ``page_chars`` characters of about ``sample_pages`` pages, chosen
    by hash.  Nothing in the pages says what is article text, so no page of theirs serves as an example.
    """
    share = min(1.0, sample_pages / max(1, pages.count()))
    draw = F.shiftrightunsigned(F.xxhash64("html"), 11) / F.lit(float(1 << 53))
    rows = pages.where(F.col("html").isNotNull() & (draw < share)).select(F.substring("html", 1, page_chars).alias("html")).distinct().collect()
    return train_labeller([w for r in sorted(rows) for b in page_blocks(r["html"]) for w in b.text.split()])


def main_text(html: Column, labeller: Labeller) -> Column:
    """Article text of a page, its blocks in page order joined by empty lines.

    The whole page is read.  White space within a block is one space and character references are decoded.  NULL,
    empty and blank pages, and pages without an article, give an empty text.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        blocks = [page_blocks(x) for x in pages]
        chosen = labeller.label(blocks)
        return pd.Series(["\n\n".join(b.text for b, keep in zip(own, kept) if keep) for own, kept in zip(blocks, chosen)])

    return extract(html)
