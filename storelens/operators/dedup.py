"""Keeping one row per key: the newest landed copy, with a total tie-break.

Deduplication is written as an aggregation, not as a ranking window: each
task first reduces its own rows to one per key (partial aggregation before the
shuffle), so a hot key -- or the group of all NULL ids -- reaches the reducer
as at most one row per map task instead of as one giant window partition.
The winner is the minimum of a struct whose fields encode the ordering, which
makes the choice deterministic whatever the partitioning.

Rows whose key occurs once need none of this.  A first pass over the keys alone
tells most of them, and they are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATEST_LAST = 2**63 - 1

#: Words of 64 bits in the map that tells rows with a key of their own from others (16 MB at most, whatever the input).
KEY_WORDS = 1 << 21


def _place(key: Column) -> tuple[Column, Column]:
    """The word of the map that belongs to the hash of a key, and the three bits that stand for the key in it.

    With a single bit, the share of rows taken for copies by mistake would grow with the number of copies.
    """
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(key, start).bitwiseAND(63).cast("int")) for start in (32, 38, 44)]
    return F.pmod(key, F.lit(KEY_WORDS)), reduce(Column.bitwiseOR, bits)


def mark_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The map that tells rows with a key of their own from others, as a small table.

    It may be kept for several passes over ``df``.  Only hashes of the keys are shuffled.
    """
    repeated = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    word, bits = _place(F.col("_key"))
    return repeated.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))


def split_by_repeats(df: DataFrame, keys: Sequence[str], marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``keys`` no other row has, and all others.

    NULL equals NULL.  Some rows with a key of their own are among the others
    too, so these still need an exact look.  Rows of one key stay together.
    ``df`` is read more than once.  ``marks`` are its ``mark_repeats``, if they are known.
    """
    marked = mark_repeats(df, keys) if marks is None else marks
    word, bits = _place(F.xxhash64(*keys))
    is_marked = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(bits) == bits)
    return df.join(F.broadcast(marked), is_marked, "left_anti"), df.join(F.broadcast(marked), is_marked, "left_semi")


def _order_key(newest: str, tiebreak: Sequence[str], oldest_first: bool) -> list[Column]:
    micros = F.unix_micros(F.col(newest))
    # min() picks the winner: negate the landing time to prefer the newest
    # copy, and let a NULL landing time lose against any real one.
    lead = micros if oldest_first else -micros
    return [F.coalesce(lead, F.lit(_LATEST_LAST)).alias("_k0")] + [
        F.col(c).alias(f"_k{i + 1}") for i, c in enumerate(tiebreak)
    ]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: Sequence[str] = ("_row_hash",),
    oldest_first: bool = False,
    copies: str | None = None,
    marks: DataFrame | None = None,
) -> DataFrame:
    """One row per ``keys``: the newest by ``order`` (or the oldest with
    ``oldest_first``), ties to the smallest ``tiebreak`` values.

    NULL key values form one group.  With ``copies`` the number of input rows
    of each key is added under that name.  Rows equal in the order and all
    tie-break columns are further ordered by their remaining columns, so the
    result never depends on the input order.  ``marks`` are the rows'
    ``mark_repeats``, if they are known.
    """
    single, df = split_by_repeats(df, keys, marks)
    if copies:
        single = single.withColumn(copies, F.lit(1).cast("long"))
    value_cols = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *_order_key(order, tiebreak, oldest_first),
        F.struct(*[F.col(c) for c in value_cols]).alias("_row"),
    )
    aggs = [F.min(ordered).alias("_best")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best._row.{c}").alias(c) for c in value_cols]
    if copies:
        cols.append(F.col(copies))
    return single.unionByName(out.select(*cols))


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "received_at",
    tiebreak: Sequence[str] = ("_row_hash",),
    marks: DataFrame | None = None,
) -> DataFrame:
    """Keep the newest landed copy per key (ties to the smallest fingerprint)."""
    return pick_per_key(df, keys, order, tiebreak, marks=marks)
