"""Usage accounting: redelivered events counted once (also as a
stream), charges per user and day at the offer's hourly price, quotas, running
prepaid balances, top spenders, late arrivals and notification digests.

Money is exact: quantities are read as decimals of three places, prices are
decimal(12,4), and a charge is ``quantity * price / 60`` rounded half up to four
places only at the end, from the exact product sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType, TimestampType)

from hubflow.functions.time import utc_day, wall_clock_as_utc
from hubflow.operators.numbering import global_position
from hubflow.operators.store import TableStore
from hubflow.session import work_dir
from hubflow.sources.tables import table_scan, table_stream
from hubflow.streaming.event_days import DAY, EventDays

USAGE_SCHEMA = StructType([
    StructField("event_id", LongType()), StructField("user_id", LongType()),
    StructField("kind", StringType()), StructField("resource_id", LongType()),
    StructField("instance_name", StringType()), StructField("quantity", DoubleType()),
    StructField("unit", StringType()), StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
])
USAGE_COLUMNS = [f.name for f in USAGE_SCHEMA.fields]
QUANTITY = "decimal(20,3)"
CHARGE = "decimal(20,4)"
CHARGE_UNITS = 10_000


# --------------------------------------------------------------------------- dedup
def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the smallest received_at.

    A map-side partial aggregate keeps one candidate per event and partition,
    so only deliveries that actually repeat across partitions move twice.
    """
    row = F.struct(*[F.col(c) for c in USAGE_COLUMNS])
    return events.groupBy("event_id").agg(F.min_by(row, "received_at").alias("_r")).select("_r.*")


def usage_event_dedup(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int = 64,
                      delay_s: int = 86_400) -> DataFrame:
    """Each usage event once, first delivery kept, read from the table as a stream.

    All deliveries of an event carry its time, so only those of one event day are
    compared.  A day is reduced once no delivery has come for ``delay_s``, and again
    should one come later.
    """
    def once(deliveries: DataFrame) -> DataFrame:
        return first_deliveries(deliveries).withColumn(DAY, utc_day("ts"))

    days = EventDays(spark, out or work_dir(spark, "usage_event_dedup"), USAGE_SCHEMA, once, delay_s)
    return days.follow(table_stream(spark, folder, "usage_events", USAGE_SCHEMA, files_per_batch)).results()


def usage_events_once(spark: SparkSession, folder: str) -> DataFrame:
    return first_deliveries(table_scan(spark, folder, "usage_events"))


# --------------------------------------------------------------------------- charges
def priced_usage(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Events with ``priced`` and the exact product ``quantity * price`` (scale 7)."""
    prices = specs.select("resource_id", F.col("price_per_hour").alias("_price"))
    kept = events.where(F.col("quantity").isNotNull()).withColumn("_q", F.col("quantity").cast(QUANTITY))
    joined = kept.join(prices, "resource_id", "left")
    priced = (F.col("unit") == "minute") & F.col("_price").isNotNull()
    return joined.withColumns({
        "priced": F.coalesce(priced, F.lit(False)),
        "_product": F.when(priced, F.col("_q") * F.col("_price")),
    })


def to_charge(product_sum) -> F.Column:
    """``sum(quantity * price) / 60`` rounded half up to four places.

    The product is a whole number of 10**-7 units, so the quotient is rounded once, from exact numbers.
    """
    units = (product_sum * 10_000_000).cast("decimal(28,0)")
    return (F.signum(units) * F.floor((F.abs(units) + 30_000) / F.lit(60_000)) / CHARGE_UNITS).cast(CHARGE)


def billing(events: DataFrame, specs: DataFrame) -> DataFrame:
    usage = priced_usage(events, specs)
    return usage.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("priced").alias("priced_events"),
        F.sum(F.when(F.col("priced"), F.col("_q"))).cast("decimal(20,3)").alias("minutes"),
        to_charge(F.sum("_product")).alias("charge"),
        F.count_if(~F.col("priced")).alias("unpriced_events"),
    )


def usage_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Events, priced minutes and charge per user and UTC day."""
    return billing(usage_events_once(spark, folder), table_scan(spark, folder, "resource_specs"))


def bill_lines(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Minutes and charge per user and resource over the priced ``events``."""
    return priced_usage(events, specs).where("priced").groupBy("user_id", "resource_id").agg(
        F.sum("_q").cast("decimal(20,3)").alias("minutes"), to_charge(F.sum("_product")).alias("charge"))


def monthly_bills(spark: SparkSession, folder: str, month: str = "2026-11", issued_at: str = "2026-12-01T00:00:00Z",
                  store_root: str | None = None) -> DataFrame:
    """The bills of a month, one line per user and resource, with what came too late as adjustment.

    Bills are issued once, with the events they cover: a later run leaves them as
    they are, and the adjustments, which go on the next bill, take in all other events.
    """
    store = TableStore(spark, store_root or work_dir(spark, "monthly_bills"))
    specs = table_scan(spark, folder, "resource_specs")
    events = usage_events_once(spark, folder).where(F.date_format(utc_day("ts"), "yyyy-MM") == month)
    in_time = F.col("received_at") < F.to_timestamp(F.lit(issued_at))
    bills, billed, adjustments = f"bills_{month}", f"billed_events_{month}", f"adjustments_{month}"
    if bills in store.tables():
        issue, late = {}, events.join(store.read(billed), "event_id", "left_anti")
    else:
        issue, late = {bills: bill_lines(events.where(in_time), specs), billed: events.where(in_time).select("event_id")}, events.where(~in_time)
    store.commit({**issue, adjustments: bill_lines(late, specs).drop("minutes")})
    nothing = F.lit(0)
    lines = (store.read(bills).withColumnRenamed("charge", "billed")
             .join(store.read(adjustments).withColumnRenamed("charge", "adjustment"), ["user_id", "resource_id"], "full"))
    return lines.join(specs.select("resource_id", F.col("name").alias("resource_name")), "resource_id").select(
        "user_id", "resource_id", "resource_name", F.coalesce("minutes", nothing.cast("decimal(20,3)")).alias("minutes"),
        F.coalesce("billed", nothing.cast(CHARGE)).alias("billed"), F.coalesce("adjustment", nothing.cast(CHARGE)).alias("adjustment"))


def event_charges(events: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per priced event with its charge rounded half up to four places."""
    return (priced_usage(events, specs).where("priced")
            .select("user_id", "event_id", "ts", to_charge(F.col("_product")).alias("charge")))


def running_balances(charges: DataFrame, opening: str = "100.0000") -> DataFrame:
    """Balance after every charge, per user in order of (ts, event_id).

    The running sum is a prefix sum over the global order (user, ts, event)
    computed in range buckets, so a user with a third of all charges spreads
    over many tasks; each user's own start is subtracted.
    """
    units = charges.withColumn("_units", (F.col("charge") * CHARGE_UNITS).cast("long"))
    prefixed = global_position(units, ["user_id", "ts", "event_id"], name="_before", weight="_units")
    starts = prefixed.groupBy("user_id").agg(F.min_by("_before", F.struct("ts", "event_id")).alias("_start"))
    spent = F.col("_before") - F.col("_start") + F.col("_units")
    balance = (F.lit(opening).cast("decimal(22,4)") - (spent.cast("decimal(22,0)") / CHARGE_UNITS)).cast("decimal(22,4)")
    return (prefixed.join(starts, "user_id")
            .select("user_id", "event_id", "ts", "charge", balance.alias("balance"))
            .withColumn("overdrawn", F.col("balance") < 0))


def running_balance(spark: SparkSession, folder: str, opening: str = "100.0000") -> DataFrame:
    """Each user's prepaid balance after every priced event, with overdraft flags."""
    charges = event_charges(usage_events_once(spark, folder), table_scan(spark, folder, "resource_specs"))
    return running_balances(charges, opening)


def top_spenders(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """The users with the highest total charge, ranked from 1."""
    daily = usage_billing(spark, folder).where(F.col("priced_events") > 0)
    totals = daily.groupBy("user_id").agg(F.sum("charge").cast(CHARGE).alias("charge"),
                                          F.sum("priced_events").alias("priced_events"))
    order = [F.col("charge").desc(), F.col("user_id").asc()]
    top = totals.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "charge", "priced_events")


# --------------------------------------------------------------------------- quotas and delays
def quota_usage(events: DataFrame, cap: int = 5) -> DataFrame:
    return (events.groupBy("user_id", "kind").agg(F.count_distinct("instance_name").alias("instances"))
            .withColumn("cap", F.lit(cap)).withColumn("over_quota", F.col("instances") > F.col("cap")))


def quota_check(spark: SparkSession, folder: str, cap: int = 5) -> DataFrame:
    """Distinct instances per user and kind against the cap."""
    return quota_usage(usage_events_once(spark, folder), cap)


def late_arrivals(events: DataFrame, late_s: int = 3600) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return events.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > late_s * 1_000_000).alias("late_events"),
        (F.max(delay) / 1_000_000).alias("max_delay_s"))


def usage_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Events, events over an hour late and the longest delay per UTC day."""
    return late_arrivals(usage_events_once(spark, folder))


# --------------------------------------------------------------------------- digests
DIGEST_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("window_start", TimestampType()),
    StructField("digest_no", LongType()), StructField("messages", LongType()), StructField("bytes", LongType()),
    StructField("first_event_id", LongType()), StructField("last_event_id", LongType()),
])


def _cut_digests(max_bytes: int):
    """Greedy cut of sorted messages, carried across Arrow batches of a partition.

    Only the open digest is held, so memory does not grow with a group.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        key = None
        cur = None
        for pdf in batches:
            users = [None if pd.isna(v) else int(v) for v in pdf["user_id"]]
            windows = [None if pd.isna(v) else v for v in pdf["window_start"]]
            ids = pdf["event_id"].tolist()
            sizes = pdf["size"].tolist()
            for u, w, e, s in zip(users, windows, ids, sizes):
                k = (u, w)
                if k != key or cur is None:
                    if cur is not None:
                        out.append(tuple(cur))
                    key, cur = k, [u, w, 0, 1, s, e, e]
                elif cur[4] + s > max_bytes:
                    out.append(tuple(cur))
                    cur = [u, w, cur[2] + 1, 1, s, e, e]
                else:
                    cur[3] += 1
                    cur[4] += s
                    cur[6] = e
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[f.name for f in DIGEST_SCHEMA.fields])
                out = []
        if cur is not None:
            out.append(tuple(cur))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in DIGEST_SCHEMA.fields])

    return cut


def digests(messages: DataFrame, window_s: int = 600, max_bytes: int = 20_480) -> DataFrame:
    """Digests per recipient and window, cut so that none exceeds ``max_bytes``.

    Messages are hash-partitioned by (recipient, window) and sorted within the
    partition, then one pass cuts digests; a key equality test on NULL keys
    treats NULL like any other value, as grouping does.
    """
    sized = messages.select(
        "user_id", "event_id", "ts",
        F.timestamp_seconds(F.floor(F.unix_seconds("ts") / window_s) * window_s).alias("window_start"),
        (F.coalesce(F.octet_length("props"), F.lit(0)) + 1).cast("long").alias("size"))
    ordered = (sized.repartition("user_id", "window_start")
               .sortWithinPartitions("user_id", "window_start", "ts", "event_id"))
    cut = ordered.select("user_id", "window_start", "event_id", "size").mapInPandas(_cut_digests(max_bytes), DIGEST_SCHEMA)
    return cut.withColumn("digest_no", F.col("digest_no").cast("int"))


def notification_digest(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int = 64,
                        lateness_s: int = 3600) -> DataFrame:
    """Ten-minute digests per recipient of at most 20,480 bytes each, from a stream of messages.

    A day's digests are cut when the stream is ``lateness_s`` past it; a message that
    comes later still has its day cut anew.
    """
    schema = table_scan(spark, folder, "events").schema
    stream = table_stream(spark, folder, "events", schema, files_per_batch).withColumn("ts", wall_clock_as_utc("ts"))

    def cut(messages: DataFrame) -> DataFrame:
        return digests(messages.dropDuplicates()).withColumn(DAY, utc_day("window_start"))

    return EventDays(spark, out or work_dir(spark, "notification_digest"), stream.schema, cut, lateness_s).follow(stream).results()
