"""Fact-to-dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join facts to a dimension (``left`` or ``inner``).

    Output columns are the fact columns followed by the dimension's non-key columns; NULL keys never
    match.  Spark broadcasts the dimension if its size in bytes allows.  Otherwise it shuffles both sides
    and splits the partitions of hot keys at run time.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports left and inner joins")
    added = [c for c in dim.columns if c not in keys]
    return facts.join(dim, list(keys), how).select(*facts.columns, *added)
