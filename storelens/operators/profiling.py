"""Diagnostics over raw feeds and silver tables.

These answer "what is wrong with the data" questions: repeated and
conflicting copies, fingerprints shared by different rows, values that fail to
parse, store ids without a usable store record, late landings, dark counters
and missing hours.  Distinct counts are written as two-level aggregations
(first by the full value, then by the key), which pre-aggregate in every task
and never hold a whole group in one place.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import hour_start
from storelens.functions.hashing import row_hash
from storelens.functions.numeric import money_round, money_sum, round_half_up
from storelens.functions.parse import parse_date, parse_double, parse_int, parse_timestamp
from storelens.operators.conform import dense_grid
from storelens.operators.dedup import pick_per_key, split_by_repeats
from storelens.sources.feeds import FEED_TEXT_COLUMNS


# ------------------------------------------------------------ copies


def latest_versions(raw: DataFrame, feed: str, keys: Sequence[str]) -> DataFrame:
    """Newest landed row per exact key text, with the number of copies."""
    text = list(FEED_TEXT_COLUMNS[feed])
    hashed = raw.select(*text, "received_at", row_hash(text).alias("_row_hash"))
    return pick_per_key(hashed, keys, "received_at", ("_row_hash",), copies="copies")


def duplicate_ids(raw: DataFrame, key: str, out: str = "rows") -> DataFrame:
    """Ids occurring more than once (NULL ids one group), with row counts."""
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def conflicting_copies(
    raw: DataFrame,
    keys: Sequence[str],
    content: Sequence[str],
    rows_name: str,
    keep_null_keys: bool = True,
) -> DataFrame:
    """Keys whose copies disagree in ``content`` (NULL equal to NULL).

    Output: the keys, ``rows_name`` (rows), ``versions`` (distinct contents),
    ``first_received`` and ``last_received``.
    """
    df = raw
    if not keep_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    per_version = df.groupBy(*keys, *content).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return (
        per_version.groupBy(*keys)
        .agg(
            F.sum("_n").cast("long").alias(rows_name),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
        .where(F.col("versions") >= 2)
    )


def row_hash_collisions(raw_bills: DataFrame) -> DataFrame:
    """Fingerprints shared by rows whose text columns differ.

    NULL and empty text are distinct values here, although the fingerprint
    writes both as empty text.
    """
    text = list(FEED_TEXT_COLUMNS["bills"])
    hashed = raw_bills.select(*text, row_hash(text).alias("_row_hash"))
    _, repeated = split_by_repeats(hashed, ["_row_hash"])
    per_variant = repeated.groupBy("_row_hash", *text).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("_row_hash")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


# ------------------------------------------------------------ parsing


# Declared type of each profiled feed column.
DECLARED_TYPES: dict[str, dict[str, str]] = {
    "footfall": {"trade_date": "date", "hour": "int", "footfall": "int"},
    "bills": {"bill_ts": "timestamp", "items": "int", "bill_amount": "double"},
}

_PARSE = {"date": parse_date, "int": parse_int, "double": parse_double, "timestamp": parse_timestamp}


def unparseable_values(raw: DataFrame, feed: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Per column: non-null raw values, those failing to parse, and the
    number of distinct failing texts.  One pass and one shuffle per feed."""
    types = dict(types or DECLARED_TYPES[feed])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw"),
                (F.col(c).isNotNull() & _PARSE[t](c).isNull()).alias("failed"),
            )
            for c, t in types.items()
        ]
    )
    long = raw.select(F.inline(cells))
    return long.groupBy("column_name").agg(
        F.lit(feed).alias("feed"),
        F.count("raw").alias("non_null"),
        F.count_if(F.col("failed")).alias("failed"),
        F.count_distinct(F.when(F.col("failed"), F.col("raw"))).alias("distinct_failed"),
    ).select("feed", "column_name", "non_null", "failed", "distinct_failed")


# ------------------------------------------------------------ references


def store_reference_issues(stores: DataFrame, footfall: DataFrame, bills: DataFrame) -> DataFrame:
    """Store ids used by the feeds with no usable store record.

    Usable means an exact id match with a non-null city.  Counts are per exact
    id text; each feed is pre-aggregated by id before anything is joined, so a
    busy store costs one row per task.
    """
    ff = footfall.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("footfall_rows"))
    bl = bills.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("bill_rows"))
    used = ff.join(bl, "store_id", "full_outer")
    dim = stores.groupBy("store_id").agg(F.max(F.col("city").isNotNull()).alias("_has_city"))
    joined = used.join(dim, "store_id", "left")
    issue = F.when(F.col("_has_city").isNull(), F.lit("no_store")).when(~F.col("_has_city"), F.lit("no_city"))
    return joined.where(issue.isNotNull()).select(
        "store_id",
        issue.alias("issue"),
        F.coalesce(F.col("footfall_rows"), F.lit(0)).cast("long").alias("footfall_rows"),
        F.coalesce(F.col("bill_rows"), F.lit(0)).cast("long").alias("bill_rows"),
    )


# ------------------------------------------------------------ landing delay


def late_bill_report(raw_bills: DataFrame) -> DataFrame:
    """How late bills land after the hour they were rung up, per store text.

    Delay = landing time - end of the bill's hour; late means over 1 hour,
    very late over 24 hours.
    """
    ts = parse_timestamp("bill_ts")
    hour_end = hour_start(ts) + F.expr("INTERVAL 1 HOUR")
    delay_h = (F.unix_micros(F.col("received_at")) - F.unix_micros(hour_end)).cast("double") / F.lit(3.6e9)
    base = raw_bills.where(F.col("store_id").isNotNull()).select("store_id", delay_h.alias("_d"))
    return (
        base.where(F.col("_d").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_d") > 1).alias("late_rows"),
            F.count_if(F.col("_d") > 24).alias("very_late_rows"),
            F.max("_d").alias("max_delay_hours"),
        )
    )


# ------------------------------------------------------------ door counters


def sensor_health(typed_footfall: DataFrame, offline: str = "OFFLINE", fault: str = "ERR") -> DataFrame:
    """Per store: readings, usable, offline and faulty hours, usable share.

    ``typed_footfall`` carries the masked ``footfall`` and the raw text in
    ``footfall_raw``.
    """
    ok = F.coalesce(F.col("footfall") > 0, F.lit(False))
    return (
        typed_footfall.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(ok).alias("usable"),
            F.count_if(F.coalesce(F.col("counter_status") == F.lit(offline), F.lit(False))).alias("offline"),
            F.count_if(F.coalesce(F.col("footfall_raw") == F.lit(fault), F.lit(False))).alias("err"),
        )
        .withColumn("usable_share", F.col("usable").cast("double") / F.col("readings").cast("double"))
    )


def outage_runs(silver_footfall: DataFrame, hours: Sequence[int], min_hours: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_hours`` consecutive dark trading hours.

    A store-date is considered when it has any row; an hour is dark when no
    row of it has a count above zero.  Each store-date is first folded into a
    bitmask of lit hours (one aggregate), then the runs are found over its 12
    hours with a gaps-and-islands window that never spans more than one day.
    """
    first, last = min(hours), max(hours)
    lit_bit = F.when(
        (F.col("footfall") > 0) & F.col("hour").between(first, last),
        F.pow(F.lit(2), F.col("hour") - first).cast("long"),
    ).otherwise(F.lit(0).cast("long"))
    days = (
        silver_footfall.where(F.col("trade_date").isNotNull())
        .groupBy("store_id", "trade_date")
        .agg(F.bit_or(lit_bit).alias("_lit"))
    )
    cells = days.select(
        "store_id", "trade_date", "_lit", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour")
    ).where(F.col("_lit").bitwiseAND(F.pow(F.lit(2), F.col("hour") - first).cast("long")) == 0)
    w = Window.partitionBy("store_id", "trade_date").orderBy("hour")
    islands = cells.withColumn("_grp", F.col("hour") - F.row_number().over(w))
    return (
        islands.groupBy("store_id", "trade_date", "_grp")
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
        .withColumn("hours", (F.col("last_hour") - F.col("first_hour") + 1).cast("int"))
        .where(F.col("hours") >= min_hours)
        .select(
            "store_id",
            "trade_date",
            F.col("first_hour").cast("int").alias("first_hour"),
            F.col("last_hour").cast("int").alias("last_hour"),
            "hours",
        )
    )


def missing_hours(stores: DataFrame, silver_footfall: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Store trading hours with no reading at all, between the first and last
    reported date.  The date bounds are two scalars; the candidate grid is
    generated from the stores in parallel and anti-joined to the readings."""
    bounds = silver_footfall.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return silver_footfall.select("store_id", "trade_date", "hour").limit(0)
    days = (hi - lo).days + 1
    grid = dense_grid(stores.select("store_id"), lo, days, hours).select("store_id", "trade_date", "hour")
    seen = silver_footfall.select("store_id", "trade_date", "hour")
    return grid.join(seen, ["store_id", "trade_date", "hour"], "left_anti")


def orphan_bill_hours(hourly_totals: DataFrame, silver_footfall: DataFrame) -> DataFrame:
    """Hourly bill totals whose store-hour has no door-count row."""
    seen = silver_footfall.select("store_id", "trade_date", "hour")
    return hourly_totals.join(seen, ["store_id", "trade_date", "hour"], "left_anti")


# ------------------------------------------------------------ bills


def basket_metrics(silver_bills: DataFrame) -> DataFrame:
    """Per store: bills, mean items, mean amount, refunds and revenue."""
    return silver_bills.groupBy("store_id").agg(
        F.count("bill_id").alias("bills"),
        round_half_up(F.avg("items"), 2).alias("avg_items"),
        round_half_up(F.avg("bill_amount"), 2).alias("avg_amount"),
        F.count_if(F.coalesce(F.col("bill_amount") < 0, F.lit(False))).alias("refunds"),
        money_round(money_sum("bill_amount")).alias("revenue"),
    )


def exact_median_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    when the count is even).

    Rows are first counted per (key, value) -- a partial aggregation in every
    task -- and then per key and whole unit of the value. Only the values of
    the unit that holds the median, or of the two units around it, are
    ranked, so no task ranks all amounts of a store.
    """
    number = F.col(value).cast("double")
    unit = F.when(F.isnan(number), F.lit(2**63 - 1)).otherwise(F.floor(number))
    vals = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_unit", unit)
    of_key = Window.partitionBy(key)
    so_far = of_key.orderBy("_unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lo_rank = F.floor((F.col("_count") + 1) / 2)
    hi_rank = F.ceil((F.col("_count") + 1) / 2)
    middle = (
        vals.groupBy(key, "_unit")
        .agg(F.sum("_n").alias("_n"))
        .select(
            F.col(key).alias("_key"),
            F.col("_unit").alias("_middle"),
            (F.sum("_n").over(so_far) - F.col("_n")).alias("_start"),
            F.sum("_n").over(so_far).alias("_end"),
            F.sum("_n").over(of_key).alias("_count"),
        )
        .where((F.col("_start") < hi_rank) & (F.col("_end") >= lo_rank))
    )
    within = Window.partitionBy(key, "_unit").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vals.join(middle, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_unit") == F.col("_middle"))).withColumn(
        "_through", F.col("_start") + F.sum("_n").over(within)
    )
    before = F.col("_through") - F.col("_n")
    covers_lo = (before < lo_rank) & (lo_rank <= F.col("_through"))
    covers_hi = (before < hi_rank) & (hi_rank <= F.col("_through"))
    return ranked.where(covers_lo | covers_hi).groupBy(key).agg(
        F.first("_count").cast("long").alias("amounts"),
        ((F.min(F.when(covers_lo, F.col(value))) + F.max(F.when(covers_hi, F.col(value)))) / 2).alias("median_amount"),
    )


def approx_percentiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: Mapping[str, float],
    count_name: str,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate percentiles per group with a mergeable sketch.

    The sketch's rank error is at most 1 / ``accuracy`` of the group's count,
    and each task merges only sketches, so a huge group costs sketch-sized
    memory.  Every returned value is one of the group's own values.
    """
    fractions = list(targets.values())
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(F.col(value).cast("double"), fractions, accuracy).alias("_p"),
    )
    return agg.select(
        *keys,
        count_name,
        *[F.col("_p")[i].cast("double").alias(name) for i, name in enumerate(targets)],
    )


def approx_distinct_ids(raw_bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct bill ids per store text and bill date.

    HyperLogLog sketches merge across tasks; ``rsd`` is the relative standard deviation of the estimate.
    A sketch takes a few bytes for each id until it is full, so the many small groups need little memory.
    """
    size = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    ts = parse_timestamp("bill_ts")
    base = raw_bills.where(F.col("bill_id").isNotNull() & ts.isNotNull()).select(
        "store_id", F.to_date(ts).alias("trade_date"), F.xxhash64("bill_id").alias("_id")  # a sketch leaves empty text out
    )
    return base.groupBy("store_id", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_id", F.lit(size))).cast("double").alias("distinct_bills_estimate"),
    )
