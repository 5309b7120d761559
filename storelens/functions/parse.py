"""Lenient parsing of raw feed text into typed columns.

Feeds arrive as text.  A value that does not parse becomes NULL instead of
failing the job, but the accepted forms are explicit: Spark's plain casts are
more forgiving than the feed contract (``'2025'`` casts to a date, ``'NaN'`` to
a double), so every parser first checks the text against a pattern and only
then converts it with a strict, null-on-failure function.  Everything stays a
JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw forms, after removing surrounding spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer text with optional sign and surrounding spaces; else NULL.

    Decimals (``12.5``), exponents (``1e2``), words and empty text give NULL,
    as do values outside the INT range.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Decimal or scientific notation with surrounding spaces; else NULL.

    Thousands separators, ``NaN`` and ``Infinity`` are not numbers here.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text; other layouts and impossible dates give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T`` for the space); else NULL.

    The text is read on the session clock, which jobs pin to UTC.
    """
    t = F.trim(_col(c))
    spaced = F.regexp_replace(t, "T", " ")
    return F.when(
        t.rlike(TIMESTAMP_PATTERN),
        F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "date": parse_date,
    "timestamp": parse_timestamp,
}


def parse_as(c: Column | str, type_name: str) -> Column:
    """Parse with the parser registered for ``type_name``."""
    try:
        parser = PARSERS[type_name]
    except KeyError as exc:
        raise ValueError(f"no lenient parser for type {type_name!r}") from exc
    return parser(c)
