"""Sums and means whose partial states can be stored and merged later.

A partial state is an ordinary double sum and the count of non-NULL values.  A NaN spreads to
every sum it enters; sums of the same rows may differ in their last digits with the partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SumSpec:
    """A summed measure: output name and source expression."""

    name: str
    expr: Column


def partial_sums(spec: SumSpec) -> list[Column]:
    """Aggregate expressions of the partial state of ``spec``: ``<name>__sum`` and ``<name>__n``."""
    return [F.sum(spec.expr).alias(f"{spec.name}__sum"), F.count(spec.expr).alias(f"{spec.name}__n")]


def merge_partials(name: str) -> list[Column]:
    """Aggregate expressions that merge stored partial states of ``name``."""
    return [F.sum(f"{name}__sum").alias(f"{name}__sum"), F.sum(f"{name}__n").alias(f"{name}__n")]


def merge_in_order(total: str, order: str) -> Column:
    """Sum of the stored sums ``total``, always added in the order of ``order``.

    For a few rows per group: the same stored sums then give the same digits at every run.
    """
    parts = F.array_sort(F.collect_list(F.when(F.col(total).isNotNull(), F.struct(order, total))))
    added = F.aggregate(F.transform(parts, lambda x: x[total]), F.lit(0.0), lambda a, x: a + x)
    return F.when(F.count(total) > 0, added).alias(total)


def final_sum(name: str) -> Column:
    """Sum from a partial state; NULL when no value was present."""
    return F.col(f"{name}__sum")


def final_avg(name: str) -> Column:
    """Mean over non-NULL values from a partial state; NULL when there were none."""
    return F.try_divide(final_sum(name), F.col(f"{name}__n").cast("double"))
