"""Settling payments against top-ups, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions.expressions import is_order, is_recharge
from topupflow.functions.fields import EVENT_FIELDS
from topupflow.operators.normalize import event_fields
from topupflow.operators.parse import KAFKA_IDENTITY, parse_payloads
from topupflow.sources.kafka import distinct_records

SETTLED = "settled"


def reconcile_orders(records: DataFrame) -> DataFrame:
    """One row per order id with what was paid, what was topped up and how they agree.

    A payload that was sent again under another offset counts once and adds to
    ``repeat_count``. Only a digest of the payload is shuffled. Rows are first
    grouped by order id and digest, so that a very common id, such as that of
    records without one, spreads over many tasks and meets as partial sums.
    """
    parsed = parse_payloads(records, (*EVENT_FIELDS, "orderId"), KAFKA_IDENTITY, keep=("value",))
    events = parsed.select(*event_fields(KAFKA_IDENTITY, order_id=True), F.sha2("value", 256).alias("payload"))
    business = distinct_records(
        events.where(is_order() | is_recharge())
        .select("topic", "partition", "offset", F.coalesce("order_id", F.lit("")).alias("order_id"),
                is_order().alias("paid"), "payload", "fee_fen"))
    sent = (business.groupBy("order_id", "paid", "payload")
            .agg(F.count(F.lit(1)).alias("times"), F.first("fee_fen").alias("fee_fen")))
    paid = F.col("paid")
    amount = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("fee_fen"))), F.lit(0)).cast("bigint")
    return (sent.groupBy("order_id")
            .agg(F.count_if(paid).alias("order_count"), amount(paid).alias("order_amount_fen"),
                 F.count_if(~paid).alias("recharge_count"), amount(~paid).alias("recharge_amount_fen"),
                 F.sum(F.col("times") - 1).alias("repeat_count"))
            .withColumn("status", F.when(F.col("order_id") == "", "no_order_id")
                        .when(F.col("recharge_count") == 0, "unrecharged")
                        .when(F.col("order_count") == 0, "unpaid")
                        .when(F.col("order_amount_fen") != F.col("recharge_amount_fen"), "amount_differs")
                        .otherwise(SETTLED)))


def waiting_times(events: DataFrame) -> DataFrame:
    """Per province, how long orders waited for the next recharge of their id.

    Percentiles come from Spark's mergeable sketch and are off by a ten-thousandth
    of the orders at most; counts and the longest wait are exact. Orders without an
    id cannot be served and do not enter the window that finds the recharges.
    """
    rows = (events.where(is_order() | is_recharge())
            .select(F.coalesce("order_id", F.lit("")).alias("order_id"), "province", is_order().alias("paid"),
                    F.unix_micros("arrival_ts").alias("at")))
    # Latest first, so that the smallest recharge time so far is the next recharge.
    from_now_on = (Window.partitionBy("order_id").orderBy(F.desc("at"))
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    served = rows.where("order_id <> ''").withColumn(
        "recharged_at", F.min(F.when(~F.col("paid"), F.col("at"))).over(from_now_on))
    unserved = rows.where("order_id = ''").withColumn("recharged_at", F.lit(None).cast("long"))
    orders = served.unionByName(unserved).where("paid").select(
        "province", F.expr("(recharged_at - at) div 1000").alias("wait_ms"))
    percentiles = F.percentile_approx("wait_ms", [0.5, 0.9, 0.99], 10_000)
    return (orders.groupBy("province")
            .agg(F.count(F.lit(1)).alias("order_count"), F.count("wait_ms").alias("served_count"),
                 percentiles.alias("waits"), F.max("wait_ms").alias("max_wait_ms"))
            .select("province", "order_count", "served_count", F.get("waits", F.lit(0)).alias("p50_wait_ms"),
                    F.get("waits", F.lit(1)).alias("p90_wait_ms"), F.get("waits", F.lit(2)).alias("p99_wait_ms"),
                    "max_wait_ms"))
