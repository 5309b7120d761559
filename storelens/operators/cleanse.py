"""Typing, masking, flagging and rejection rules of the silver layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parse import parse_as


def project_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Select, order, compute and rename columns in one projection."""
    return df.select(*columns)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate (a Column or SQL text) is true."""
    return df.where(predicate)


def safe_cast(df: DataFrame, types: Mapping[str, str], suffix: str = "") -> DataFrame:
    """Parse text columns leniently; a value that does not parse becomes NULL.

    ``types`` maps a column to ``int``, ``double``, ``date`` or ``timestamp``.
    With a ``suffix`` the parsed value is added as a new column and the raw
    text is kept; otherwise the column is replaced in place.
    """
    return df.withColumns({f"{c}{suffix}": parse_as(c, t) for c, t in types.items()})


def strict_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Conform columns to declared types with ordinary casts."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def mask_by_status(df: DataFrame, value: str, status: str, bad: Sequence[str]) -> DataFrame:
    """Set ``value`` to NULL where ``status`` is one of ``bad`` (exact match).

    The row stays.  A NULL status does not mask.
    """
    return df.withColumn(value, F.when(F.col(status).isin(*bad), F.lit(None)).otherwise(F.col(value)))


def usable_flag(value: str, status: str | None = None, bad: Sequence[str] = ("OFFLINE",)) -> Column:
    """"Non-null and above zero", optionally also requiring a good status.

    With a status the result follows three-valued logic: a NULL status with a
    positive value gives NULL.
    """
    ok = F.col(value).isNotNull() & (F.col(value) > 0)
    if status is not None:
        ok = ~F.col(status).isin(*bad) & ok
    return ok


def flag_usable(df: DataFrame, value: str, status: str | None = None, out: str = "sensor_ok") -> DataFrame:
    """Add the usable-reading flag as ``out``."""
    return df.withColumn(out, usable_flag(value, status))


def quarantine_unparseable(
    df: DataFrame,
    raw: str,
    parsed: str,
    tokens: Sequence[str] | None,
    reason: str,
) -> DataFrame:
    """Rows whose raw text is a fault token (or, with ``tokens=None``, any
    non-null text that did not parse), with ``reason`` attached."""
    if tokens is None:
        cond = F.col(raw).isNotNull() & F.col(parsed).isNull()
    else:
        cond = F.col(raw).isin(*tokens) & F.col(parsed).isNull()
    return df.where(cond).withColumn("reason", F.lit(reason))


def classify_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "reject_reason") -> DataFrame:
    """The first matching rule names the reject reason; NULL when none match.

    ``rules`` is an ordered list of ``(reason, predicate)``.  A predicate that
    is NULL does not match.
    """
    if not rules:
        return df.withColumn(out, F.lit(None).cast("string"))
    expr = None
    for reason, pred in rules:
        expr = F.when(pred, F.lit(reason)) if expr is None else expr.when(pred, F.lit(reason))
    return df.withColumn(out, expr)


def split_rejects(df: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Disjoint and complete split on the reject reason: (accepted, rejected)."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())


def append_by_name(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    if not dfs:
        raise ValueError("append_by_name needs at least one DataFrame")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
