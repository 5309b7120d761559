"""Store-hours published live from the bill and door-count streams, each once, two hours after it ends.

The clock is the landing time, never the time that a till prints, so one till whose clock is ahead closes
no hour early. With both feeds, the one that is behind sets the clock: it doesn't matter how far the
other runs ahead. Spark's own streaming aggregation keeps the running totals of each store-hour and gives them out
once the hour has closed.

Of several copies of a bill only the first landed one counts. Bill ids are remembered for good, in state that lies on the
executors' disks. Files must land in order of landing time, and one file of bills is read at a time, by one task, since two
copies in one micro-batch are told apart by their order alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.config import DEFAULT_CONFIG
from storelens.functions.numeric import as_money, money_round, ratio
from storelens.functions.parse import parse_double, parse_timestamp
from storelens.operators.lineage import add_lineage
from storelens.plans.stages import clean_footfall
from storelens.sources.feeds import FEED_TEXT_COLUMNS

REVENUE_COLUMNS = ("store_id", "window_start", "window_end", "bills", "revenue")
CONVERSION_COLUMNS = ("store_id", "window_start", "footfall", "bills", "revenue", "conversion_rate", "sensor_ok")
#: An hour takes in what lands up to so many hours after its end.
OPEN_HOURS = 2

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _with_closing(rows: DataFrame, hour_id: Column) -> DataFrame:
    """Add `closes_at`, when the row's hour closes. A row that is late or of no hour has its own landing time there.

    So no row is older than the clock when it lands, and Spark drops none before its bill id is remembered.
    """
    closes = F.timestamp_seconds((hour_id + 1 + OPEN_HOURS) * 3600)
    timed = rows.withColumns({"closes_at": F.greatest("received_at", closes), "_closes": closes})
    return timed.withWatermark("closes_at", "0 seconds")


def _in_time() -> Column:
    """Whether a row landed before its hour closed.

    This condition reads the event time, so Spark can't filter rows before they have been seen.
    """
    return F.coalesce(F.col("closes_at") == F.col("_closes"), F.lit(False))


def _clock(landed: DataFrame) -> DataFrame:
    """No rows, but their landing times hold the event time back: Spark follows the slowest of a query's watermarks."""
    return landed.select(F.col("received_at").alias("closes_at")).withWatermark("closes_at", "1 millisecond").where("closes_at IS NULL")


def first_bills(landed: DataFrame) -> DataFrame:
    """From a stream of raw bills, those that count: the first landed copy of each id, if it landed in time."""
    hour_id = F.when(F.col("bill_id").isNotNull(), F.floor(F.unix_timestamp(parse_timestamp("bill_ts")) / 3600))
    # One task reads the file, however large, so that the copies of a bill arrive in their order.
    typed = _with_closing(landed.coalesce(1), hour_id).select(
        F.when(F.col("_closes").isNotNull(), F.col("bill_id")).alias("_counted_id"), "store_id", "bill_amount", "closes_at", "_closes"
    )
    amount = parse_double("bill_amount")
    exact = as_money(amount)
    first = typed.dropDuplicates(["_counted_id"]).where(_in_time()).select(
        "store_id", "closes_at", F.lit(True).alias("is_bill"), exact.alias("exact"), F.when(exact.isNull(), amount).alias("large")
    )
    return first.unionByName(_clock(landed), allowMissingColumns=True)


def timely_readings(landed: DataFrame) -> DataFrame:
    """From a stream of raw door counts, the clean ones of a known hour that landed in time."""
    clean = clean_footfall(add_lineage(landed, FEED_TEXT_COLUMNS["footfall"]), DEFAULT_CONFIG)
    hour_id = F.when(F.col("hour").between(0, 23), F.unix_date("trade_date").cast("long") * 24 + F.col("hour"))
    newest_first = F.struct((-F.unix_micros("received_at")).alias("landed"), F.col("_row_hash"), F.col("footfall"))
    timely = _with_closing(clean, hour_id).where(_in_time()).select("store_id", "closes_at", F.lit(False).alias("is_bill"), newest_first.alias("reading"))
    return timely.unionByName(_clock(landed), allowMissingColumns=True)


def closed_hours(rows: DataFrame) -> DataFrame:
    """A row per store and hour of the stream, once the hour has closed."""
    totals = [F.count_if("is_bill").alias("bills"), F.sum("exact").alias("exact"), F.sum("large").alias("large")]
    if "reading" in rows.columns:
        totals.append(F.min("reading").alias("reading"))
    revenue = F.coalesce(F.col("exact").cast("double") + F.col("large"), F.col("exact").cast("double"), F.col("large"))
    hours = rows.groupBy("store_id", "closes_at").agg(*totals)
    return hours.withColumns({"window_start": F.col("closes_at") - F.expr(f"interval {1 + OPEN_HOURS} hours"), "revenue": money_round(revenue)})


def hourly_revenue(bills: DataFrame) -> DataFrame:
    """Bills and revenue per store and hour, from a stream of raw bills. `revenue` is null if no bill has an amount."""
    return closed_hours(first_bills(bills)).withColumn("window_end", F.col("window_start") + F.expr("interval 1 hour")).select(*REVENUE_COLUMNS)


def live_conversion(footfall: DataFrame, bills: DataFrame) -> DataFrame:
    """Conversion per store and hour with a reading or a bill, from both raw streams. The newest reading in time counts."""
    sensor_ok = F.coalesce(F.col("footfall") > 0, F.lit(False))
    hours = closed_hours(first_bills(bills).unionByName(timely_readings(footfall), allowMissingColumns=True)).withColumn("footfall", F.col("reading.footfall"))
    return hours.withColumns(
        {"revenue": F.coalesce("revenue", F.lit(0.0)), "conversion_rate": F.when(sensor_ok, ratio("bills", "footfall")), "sensor_ok": sensor_ok}
    ).select(*CONVERSION_COLUMNS)


def start_publishing(hours: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed hours to a table. A stopped query resumes from its checkpoint and publishes no hour twice.

    Every micro-batch saves each partition of the state, even if nothing in it changed. So there are no more of them than tasks
    that run at once. Their number stays what it was when the query first started.
    """
    spark = hours.sparkSession
    usual = {name: spark.conf.get(name) for name in (_STATE_STORE, _PARTITIONS)}
    writer = hours.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    try:  # a query keeps the settings it was started with
        spark.conf.set(_STATE_STORE, _ON_DISK)
        spark.conf.set(_PARTITIONS, str(min(int(usual[_PARTITIONS]), spark.sparkContext.defaultParallelism)))
        return writer.start(out_path)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
