"""Working on a corpus in blocks of a few megabytes that exchange packed arrays.

A block holds whole documents, dealt by hash of their id, so that the same documents meet again in every step.
What blocks ask of others is dealt by hash ranges: one row for each block and range, with
all its numbers packed into binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.anchors import text_bytes

# Stands for a NULL document id; sorts before all others.
NO_ID = -(1 << 63)
ASK = "part long, block long, numbers binary"
KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def text_size(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(total: int, block_bytes: int, doc_id: str = "doc_id") -> Column:
    """The ``block`` of a document, when ``total`` bytes are dealt into blocks of about ``block_bytes``."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))), F.lit(1 + total // block_bytes)).alias("block")


def text_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int = 1 << 22) -> Iterator[pa.Table]:
    """Arrow batches cut into tables of about ``slice_bytes`` of text, never within a document."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        size = np.diff(text_bytes(table["text"])[1].cumsum() // slice_bytes, prepend=0)
        edges = [0, *np.flatnonzero(size)[1 if len(size) and size[0] else 0 :].tolist(), len(table)]
        yield from (table.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def arrays_of(table: pa.Table, name: str, dtype: type) -> list[np.ndarray]:
    """The arrays packed into a binary column by :func:`table_of`, one for each row."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x), dtype) for x in table[name].to_pylist()]


def column_of(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """All numbers of a packed column, one row after another."""
    return np.concatenate([np.zeros(0, dtype), *arrays_of(table, name, dtype)])


def share_of(numbers: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of the 64-bit numbers each number is in."""
    return ((numbers >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def runs_of(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values in a sorted array."""
    start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    return start, np.append(start[1:], len(part)) if len(part) else start


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of columns given as ``name kind, name kind, ...``."""
    return pa.schema([(name, KINDS[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def table_of(rows: list[tuple], ddl: str) -> pa.Table:
    """Rows as an Arrow table; columns as for :func:`arrow_schema`, with arrays packed into the binary ones."""
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [()] * len(schema)
    pack = zstandard.ZstdCompressor(level=1).compress
    packed = ([pack(np.ascontiguousarray(x)) for x in c] if f.type == pa.binary() else c for c, f in zip(columns, schema))
    return pa.table([pa.array(c, f.type) for c, f in zip(packed, schema)], schema=schema)


def shared_numbers(table: pa.Table) -> pa.Table:
    """Of the numbers in one range, those that occur twice, for every block that sent them.

    The lowest bit isn't part of a number; it says that the block alone has it twice.
    """
    each = arrays_of(table, "numbers", np.uint64)
    sent = np.sort(np.concatenate(each))
    name = sent | np.uint64(1)
    start, end = runs_of(name)
    common = name[start[(end - start > 1) | (sent[end - 1] == name[start])]]
    back = [np.intersect1d(x | np.uint64(1), common, assume_unique=True) for x in each]
    return table_of(list(zip(table["part"].to_pylist(), table["block"].to_pylist(), back)), ASK)
