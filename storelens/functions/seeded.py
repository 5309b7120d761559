"""Repeatable random draws fixed by a seed and a row's key.

``rand(seed)`` depends on how rows are partitioned, so the same seed can give
different data on another cluster.  These draws hash the seed together with
the row's key columns instead: the same seed and key always give the same
value, whatever the partitioning or row order, and the work stays a JVM
expression (``xxhash64``) with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def _unit_interval(seed: int, keys: Sequence[Column | str], stream: int) -> Column:
    """A value in (0, 1) from 53 bits of a hash of seed, stream and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *cols)
    bits = F.pmod(h, F.lit(_MANTISSA))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def seeded_uniform(seed: int, keys: Sequence[Column | str], lo: float = 0.0, hi: float = 1.0) -> Column:
    """Uniform draw in [lo, hi) fixed by ``seed`` and the key columns."""
    u = _unit_interval(seed, keys, 0)
    return F.lit(float(lo)) + u * F.lit(float(hi) - float(lo))


def seeded_normal(seed: int, keys: Sequence[Column | str]) -> Column:
    """Standard normal draw (Box-Muller over two independent hashed uniforms)."""
    u1 = _unit_interval(seed, keys, 1)
    u2 = _unit_interval(seed, keys, 2)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def seeded_lognormal(seed: int, keys: Sequence[Column | str], mu: float, sigma: float, places: int = 2) -> Column:
    """exp(mu + sigma * z) rounded to ``places``; always positive."""
    z = seeded_normal(seed, keys)
    amount = F.exp(F.lit(float(mu)) + F.lit(float(sigma)) * z)
    smallest = 10.0 ** (-places)
    return F.greatest(F.round(amount, places), F.lit(smallest))


# Kronecker (additive recurrence) multipliers: the golden ratio for one
# dimension and the plastic-number pair for two (Roberts' R-sequences).
GOLDEN = (math.sqrt(5.0) - 1.0) / 2.0
PLASTIC = 1.324717957244746025960908854
_R2 = (1.0 / PLASTIC, 1.0 / PLASTIC**2)
_SCALE = 2**53


def _sequence_point(seed: int, index: Column | str, multiplier: float, stream: int) -> Column:
    """frac(offset(seed, stream) + index * multiplier) in (0, 1), computed
    exactly in decimals so large indexes lose no precision."""
    idx = F.col(index) if isinstance(index, str) else index
    step = F.lit(int(round(multiplier * _SCALE))).cast("decimal(20,0)")
    offset = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(int(stream))), F.lit(_SCALE)).cast("decimal(20,0)")
    raw = idx.cast("decimal(20,0)") * step + offset
    bits = F.pmod(raw, F.lit(_SCALE).cast("decimal(20,0)"))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(_SCALE))


def sequence_uniform(seed: int, index: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """A seeded low-discrepancy draw in [lo, hi) for row number ``index``.

    Rows numbered 0..n-1 (for example a grid's cell ordinal) spread over the
    range far more evenly than independent draws, so the empirical
    distribution is within about log(n)/n of uniform; the seed shifts the
    whole sequence, so another seed gives other values.
    """
    u = _sequence_point(seed, index, GOLDEN, 0)
    return F.lit(float(lo)) + u * F.lit(float(hi) - float(lo))


def sequence_lognormal(seed: int, index: Column | str, mu: float, sigma: float, places: int = 2) -> Column:
    """exp(mu + sigma * z) with z from Box-Muller over the seeded 2-D
    low-discrepancy sequence at ``index``; rounded to ``places``, positive."""
    u1 = _sequence_point(seed, index, _R2[0], 1)
    u2 = _sequence_point(seed, index, _R2[1], 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    amount = F.exp(F.lit(float(mu)) + F.lit(float(sigma)) * z)
    return F.greatest(F.round(amount, places), F.lit(10.0 ** (-places)))
