"""Orderings and top-k.

A sort key is written as ``("column", "desc")`` or ``("column", "asc")``;
ascending keys put nulls last and descending keys put nulls last too, so
results never depend on Spark's null-first default.  ``top_k`` is a sort
followed by a limit, which Spark plans as ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those are merged, with no full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortSpec = Sequence[tuple[str, str]]


def sort_key(spec: SortSpec) -> list[Column]:
    out = []
    for name, direction in spec:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def order_by(df: DataFrame, spec: SortSpec) -> DataFrame:
    """Sorts whole rows by ``spec``; ties beyond it keep no defined order."""
    return df.orderBy(*sort_key(spec))


def top_k(df: DataFrame, spec: SortSpec, k: int) -> DataFrame:
    """The first ``k`` rows in ``spec`` order; ties never extend the result."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*sort_key(spec)).limit(k)
