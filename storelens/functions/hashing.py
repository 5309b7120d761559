"""Row fingerprints for lineage.

The fingerprint is the lowercase hex SHA-256 of the row's raw text columns in
table order, NULL written as empty text, joined by two pipe characters.  The
separator is not escaped, so different rows can share a fingerprint; it is a
lineage aid, never a key (see ``row_hash_collisions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_HASH_SEPARATOR = "||"


def row_hash(columns: Sequence[str], sep: str = ROW_HASH_SEPARATOR) -> Column:
    """SHA-256 hex over ``columns`` (NULL as empty text) joined by ``sep``."""
    if not columns:
        raise ValueError("row_hash needs at least one column")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)
