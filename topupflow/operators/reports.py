"""Filters, running totals and top-k reports over events.

All aggregates here are hash aggregates with a partial (map-side) step, so
a hot province or service costs one row per task in the shuffle, whatever
its share of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions.expressions import is_order, is_recharge
from topupflow.functions.fields import (
    ORDER_SERVICE, RECHARGE_OK_MESSAGE, RECHARGE_SERVICE, TOP_N,
)


def successful_orders(events: DataFrame) -> DataFrame:
    """Events that are orders: usable payment notices with code 0000."""
    return events.where(is_order())


def successful_recharges(events: DataFrame) -> DataFrame:
    """Events that are recharges: usable recharge requests with the success text."""
    return events.where(is_recharge())


def business_events(events: DataFrame) -> DataFrame:
    """Events that are orders or recharges, the input of the running totals."""
    return events.where(is_order() | is_recharge())


def notified_or_recharged(summary: DataFrame) -> DataFrame:
    """Usable payment notices of any result code, plus recharges."""
    usable = F.col("reject_reason").isNull()
    notice = F.col("service_name") == F.lit(ORDER_SERVICE)
    recharge = ((F.col("service_name") == F.lit(RECHARGE_SERVICE))
                & (F.col("result_msg") == F.lit(RECHARGE_OK_MESSAGE)))
    return summary.where(usable & (notice | recharge))


def service_counts(summary: DataFrame) -> DataFrame:
    """Count of kept records per service (payment notices and recharges)."""
    return (notified_or_recharged(summary)
            .groupBy("service_name").agg(F.count(F.lit(1)).alias("event_count")))


def service_totals(events: DataFrame) -> DataFrame:
    """Amount and count of orders and recharges per service."""
    return (business_events(events)
            .groupBy("service_name")
            .agg(F.sum("fee_fen").alias("amount_fen"),
                 F.count(F.lit(1)).alias("event_count")))


def business_totals_by_province_hour(events: DataFrame) -> DataFrame:
    """Amount and count of orders and recharges per (service, province, hour).

    The overview, province totals and hourly profile are roll-ups of this
    table, whose size is bounded by services x provinces x hours.
    """
    return (business_events(events)
            .groupBy("service_name", "province", "hour")
            .agg(F.sum("fee_fen").alias("amount_fen"),
                 F.count(F.lit(1)).alias("event_count")))


def business_overview(events: DataFrame) -> DataFrame:
    """Exactly one row: order count, order amount (fen) and recharge count."""
    order = is_order()
    return business_events(events).agg(
        F.count_if(order).alias("order_count"),
        F.coalesce(F.sum(F.when(order, F.col("fee_fen"))), F.lit(0)).cast("bigint")
        .alias("order_amount_fen"),
        F.count_if(is_recharge()).alias("recharge_count"))


def overview_from_totals(totals: DataFrame) -> DataFrame:
    """The overview rolled up from ``business_totals_by_province_hour`` rows."""
    order = F.col("service_name") == F.lit(ORDER_SERVICE)
    recharge = F.col("service_name") == F.lit(RECHARGE_SERVICE)
    return totals.agg(
        F.coalesce(F.sum(F.when(order, F.col("event_count"))), F.lit(0)).cast("bigint")
        .alias("order_count"),
        F.coalesce(F.sum(F.when(order, F.col("amount_fen"))), F.lit(0)).cast("bigint")
        .alias("order_amount_fen"),
        F.coalesce(F.sum(F.when(recharge, F.col("event_count"))), F.lit(0)).cast("bigint")
        .alias("recharge_count"))


def province_order_totals(events: DataFrame) -> DataFrame:
    """Order count per province; unknown codes share one label."""
    return successful_orders(events).groupBy("province").agg(
        F.count(F.lit(1)).alias("order_count"))


def province_recharge_totals(events: DataFrame) -> DataFrame:
    """Recharge count per province."""
    return successful_recharges(events).groupBy("province").agg(
        F.count(F.lit(1)).alias("recharge_count"))


def hourly_recharge_profile(events: DataFrame) -> DataFrame:
    """Recharge amount and count by hour of day, all dates merged."""
    return (successful_recharges(events)
            .groupBy("hour")
            .agg(F.sum("fee_fen").alias("amount_fen"),
                 F.count(F.lit(1)).alias("recharge_count")))


def province_counts(events: DataFrame) -> DataFrame:
    """Orders and recharges per province in one pass (conditional aggregate)."""
    return (business_events(events)
            .groupBy("province")
            .agg(F.count_if(is_order()).alias("order_count"),
                 F.count_if(is_recharge()).alias("recharge_count")))


def province_counts_from_totals(totals: DataFrame) -> DataFrame:
    """Orders and recharges per province rolled up from running totals."""
    order = F.col("service_name") == F.lit(ORDER_SERVICE)
    recharge = F.col("service_name") == F.lit(RECHARGE_SERVICE)
    return (totals.groupBy("province")
            .agg(F.coalesce(F.sum(F.when(order, F.col("event_count"))), F.lit(0))
                 .cast("bigint").alias("order_count"),
                 F.coalesce(F.sum(F.when(recharge, F.col("event_count"))), F.lit(0))
                 .cast("bigint").alias("recharge_count")))


def hourly_from_totals(totals: DataFrame) -> DataFrame:
    """The hourly recharge profile rolled up from running totals."""
    return (totals.where(F.col("service_name") == F.lit(RECHARGE_SERVICE))
            .groupBy("hour")
            .agg(F.sum("amount_fen").cast("bigint").alias("amount_fen"),
                 F.sum("event_count").cast("bigint").alias("recharge_count")))


def rank_top(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` rows with most orders, ties by province in code-point order.

    Provinces without orders are not ranked. The sort and limit plan as
    ``TakeOrderedAndProject``: each task keeps its own top ``n`` and only
    those meet in the final step.
    """
    return (counts.where(F.col("order_count") > 0)
            .orderBy(F.col("order_count").desc(), F.col("province").asc())
            .limit(n))


def top_provinces(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` provinces with most orders."""
    return rank_top(province_order_totals(events), n).select("province", "order_count")


def success_rate(recharges, orders):
    """recharges / orders rounded half up to one decimal, in exact integer steps."""
    numerator = F.lit(20) * recharges + orders
    denominator = F.lit(2) * orders
    tenths = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return tenths.cast("double") / F.lit(10.0)


def top_success_from_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` by orders, then those with recharges, with their success rate.

    The cut to ``n`` happens before provinces without recharges are
    dropped, so fewer than ``n`` rows can remain and lower provinces are not
    promoted.
    """
    ranked = rank_top(counts, n)
    return (ranked.where(F.col("recharge_count") > 0)
            .select("province", "order_count",
                    success_rate(F.col("recharge_count"), F.col("order_count"))
                    .alias("success_rate")))


def top_province_success(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Flagship report: the ``n`` provinces with most orders and their success rate."""
    return top_success_from_counts(province_counts(events), n)


# Percentiles of the duration profile, and the sketch accuracy: a reported
# percentile's rank is off by at most 1/accuracy of the group's size.
DURATION_PERCENTILES = (0.5, 0.9, 0.99)
DURATION_ACCURACY = 10_000


def request_duration_profile(timed: DataFrame) -> DataFrame:
    """Request duration per (service, gateway): count, median, 90th and 99th
    percentile and maximum, in ms.

    Percentiles come from Spark's mergeable quantile sketch, built partially
    in every task, so a hot service or gateway never gathers its values in
    one place; count and maximum are exact.
    """
    quantiles = F.percentile_approx("duration_ms", list(DURATION_PERCENTILES),
                                    DURATION_ACCURACY)
    return (timed.groupBy("service_name", "gateway_id")
            .agg(F.count(F.lit(1)).alias("request_count"), quantiles.alias("q"),
                 F.max("duration_ms").alias("max_ms"))
            .select("service_name", "gateway_id", "request_count",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms"), "max_ms"))
