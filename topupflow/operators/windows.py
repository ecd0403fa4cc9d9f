"""Trailing windows of arrival time: one tick, every tick, and 6-second panes.

A window of length L at tick ``as_of`` (a multiple of 6 seconds since the
epoch) holds the events with ``as_of - L <= arrival_ts < as_of``. Because
``as_of`` and L are multiples of 6 seconds, a window is exactly a run of
whole 6-second panes, which is what makes panes the building block of the
streaming and backfill forms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions.expressions import (
    PANE_MICROS, is_order, is_recharge, pane_index, pane_start, tick_after, tick_timestamp,
)
from topupflow.functions.fields import LAST_HOUR_SECONDS, LAST_MINUTE_SECONDS, PANE_SECONDS

TICKS_PER_DAY = 86_400 // PANE_SECONDS
PANE_MEASURES = ("order_count", "recharge_count", "recharge_amount_fen")


def to_micros(as_of) -> int:
    """Epoch microseconds of a tick given as micros or a datetime (naive = UTC)."""
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        delta = as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"as_of must be epoch micros or a datetime, not {type(as_of)!r}")


def time_span_ticks(records: DataFrame, ts_column: str = "timestamp") -> tuple[int, int] | None:
    """(first, last) tick in epoch micros: the first multiples of 6 seconds
    strictly after the smallest and the largest arrival time.

    One global aggregate over a single column; the partial step runs in
    every task, so only one row per task reaches the final step.
    """
    ts = F.col(ts_column)
    row = records.agg(F.unix_micros(tick_after(F.min(ts))).alias("first"),
                      F.unix_micros(tick_after(F.max(ts))).alias("last")).first()
    if row is None or row["last"] is None:
        return None
    return int(row["first"]), int(row["last"])


def default_as_of(records: DataFrame, ts_column: str = "timestamp") -> int | None:
    """The default tick: first multiple of 6 seconds after the newest record."""
    span = time_span_ticks(records, ts_column)
    return None if span is None else span[1]


def window_bounds(as_of: int, seconds: int) -> tuple[Column, Column]:
    """Literal timestamps [as_of - seconds, as_of) for filters that reach the scan."""
    return (F.timestamp_micros(F.lit(as_of - seconds * 1_000_000)),
            F.timestamp_micros(F.lit(as_of)))


def in_window(as_of: int, seconds: int, ts_column: str = "arrival_ts") -> Column:
    """Membership of a trailing window of ``seconds`` ending at ``as_of``."""
    lo, hi = window_bounds(as_of, seconds)
    ts = F.col(ts_column)
    return (ts >= lo) & (ts < hi)


def window_counts(events: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Orders, recharges and recharge amount per province in one window."""
    order, recharge = is_order(), is_recharge()
    return (events.where(in_window(as_of, seconds) & (order | recharge))
            .groupBy("province")
            .agg(F.count_if(order).alias("order_count"),
                 F.count_if(recharge).alias("recharge_count"),
                 F.coalesce(F.sum(F.when(recharge, F.col("fee_fen"))), F.lit(0))
                 .cast("bigint").alias("recharge_amount_fen")))


def orders_last_hour(events: DataFrame, as_of: int) -> DataFrame:
    """Orders per province over the trailing 60 minutes."""
    return (events.where(in_window(as_of, LAST_HOUR_SECONDS) & is_order())
            .groupBy("province").agg(F.count(F.lit(1)).alias("order_count")))


def recharges_last_hour(events: DataFrame, as_of: int) -> DataFrame:
    """Recharges per province over the trailing 60 minutes."""
    return (events.where(in_window(as_of, LAST_HOUR_SECONDS) & is_recharge())
            .groupBy("province").agg(F.count(F.lit(1)).alias("recharge_count")))


def failed_from_counts(counts: DataFrame) -> DataFrame:
    """Orders minus recharges where a province has both in the window.

    This is a difference of counts, not a matching of orders to recharges,
    so it can be negative.
    """
    return (counts.where((F.col("order_count") > 0) & (F.col("recharge_count") > 0))
            .select("province",
                    (F.col("order_count") - F.col("recharge_count")).alias("failed_count")))


def last_minute_from_counts(counts: DataFrame) -> DataFrame:
    """Recharge amount and count where a province has recharges in the window."""
    return (counts.where(F.col("recharge_count") > 0)
            .select("province", F.col("recharge_amount_fen").alias("amount_fen"),
                    "recharge_count"))


def failed_by_province(events: DataFrame, as_of: int) -> DataFrame:
    """Failures per province over the trailing 60 minutes: one conditional
    aggregate instead of joining two windowed counts."""
    return failed_from_counts(window_counts(events, as_of, LAST_HOUR_SECONDS))


def recharges_last_minute(events: DataFrame, as_of: int) -> DataFrame:
    """Recharge amount and count per province over the trailing minute."""
    return last_minute_from_counts(window_counts(events, as_of, LAST_MINUTE_SECONDS))


def province_panes(events: DataFrame) -> DataFrame:
    """Orders, recharges and recharge amount per (6-second pane, province).

    The table is bounded by the time span and the number of provinces, not
    by the number of records.
    """
    order, recharge = is_order(), is_recharge()
    return (events.where(order | recharge)
            .groupBy(pane_start(F.col("arrival_ts")).alias("pane_start"), "province")
            .agg(F.count_if(order).alias("order_count"),
                 F.count_if(recharge).alias("recharge_count"),
                 F.coalesce(F.sum(F.when(recharge, F.col("fee_fen"))), F.lit(0))
                 .cast("bigint").alias("recharge_amount_fen")))


def counts_from_panes(panes: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Window counts per province by summing the panes inside the window."""
    return (panes.where(in_window(as_of, seconds, "pane_start"))
            .groupBy("province")
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in PANE_MEASURES]))


def every_tick(panes: DataFrame, first_tick: int, last_tick: int, seconds: int,
               keep: Column) -> DataFrame:
    """Window measures per (tick, province) at every tick from first to last.

    Each pane enters the windows of the ticks just after it and leaves
    ``seconds`` later, so the window value per province is a running sum of
    enter and leave deltas over ticks. The value is constant between two
    delta ticks, so each constant segment that passes ``keep`` is expanded
    to its ticks only then: the work is proportional to panes plus output
    rows, never panes times window length. The sums run per province and day,
    so a long history spreads over many tasks; a pane whose windows reach past
    midnight counts in both days.
    """
    width = seconds // PANE_SECONDS
    first, last = first_tick // PANE_MICROS, last_tick // PANE_MICROS
    p = pane_index(F.col("pane_start"))
    days = F.sequence(F.floor((p + 1) / TICKS_PER_DAY), F.floor((p + width) / TICKS_PER_DAY))
    day_start = F.col("day") * TICKS_PER_DAY
    enter = F.struct(F.greatest(F.col("pane") + 1, day_start).alias("tick"),
                     *[F.col(m).alias(m) for m in PANE_MEASURES])
    leave = F.struct(F.least(F.col("pane") + width + 1, day_start + TICKS_PER_DAY).alias("tick"),
                     *[(-F.col(m)).alias(m) for m in PANE_MEASURES])
    deltas = (panes.select("province", p.alias("pane"), F.explode(days).alias("day"), *PANE_MEASURES)
              .select("province", "day", F.explode(F.array(enter, leave)).alias("d"))
              .select("province", "day", "d.*")
              .repartition("province", "day")
              .groupBy("province", "day", "tick")
              .agg(*[F.sum(m).alias(m) for m in PANE_MEASURES]))
    by_tick = Window.partitionBy("province", "day").orderBy("tick")
    running = by_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = deltas.select(
        "province", "tick", F.lead("tick").over(by_tick).alias("next_tick"),
        *[F.sum(m).over(running).cast("bigint").alias(m) for m in PANE_MEASURES])
    segments = (segments.where(F.col("next_tick").isNotNull() & keep)
                .withColumn("seg_lo", F.greatest(F.col("tick"), F.lit(first)))
                .withColumn("seg_hi", F.least(F.col("next_tick") - 1, F.lit(last)))
                .where(F.col("seg_lo") <= F.col("seg_hi")))
    ticks = segments.select(
        F.explode(F.sequence(F.col("seg_lo"), F.col("seg_hi"))).alias("t"),
        "province", *PANE_MEASURES)
    return ticks.select(tick_timestamp(F.col("t")).alias("as_of"), "province", *PANE_MEASURES)


def failed_by_province_backfill(panes: DataFrame, first_tick: int, last_tick: int) -> DataFrame:
    """Failures by province over the trailing hour at every tick of the span."""
    keep = (F.col("order_count") > 0) & (F.col("recharge_count") > 0)
    rows = every_tick(panes, first_tick, last_tick, LAST_HOUR_SECONDS, keep)
    return rows.select("as_of", "province",
                       (F.col("order_count") - F.col("recharge_count")).alias("failed_count"))


def recharges_last_minute_backfill(panes: DataFrame, first_tick: int,
                                   last_tick: int) -> DataFrame:
    """Recharge amount and count per province over the trailing minute at every tick."""
    keep = F.col("recharge_count") > 0
    rows = every_tick(panes, first_tick, last_tick, LAST_MINUTE_SECONDS, keep)
    return rows.select("as_of", "province", F.col("recharge_amount_fen").alias("amount_fen"),
                       "recharge_count")


def unmatched_orders(events: DataFrame, as_of: int, seconds: int = LAST_HOUR_SECONDS) -> DataFrame:
    """Per province, orders of the trailing window and those whose order id has
    no successful recharge that arrived before ``as_of``.

    The matched counterpart of ``failed_by_province``, which only subtracts
    counts. Recharges of all time are cut to the window's order ids before
    anything else, so only those few are made distinct. Both sides are
    aggregated by order id before they meet, so even an id shared by a third
    of all records reaches the join as one row per province. An order without
    an id cannot be matched and counts as unmatched.
    """
    orders = (events.where(in_window(as_of, seconds) & is_order())
              .groupBy("order_id", "province").agg(F.count(F.lit(1)).alias("orders")))
    recharged = (events.where(is_recharge() & (F.col("arrival_ts") < F.timestamp_micros(F.lit(as_of)))
                              & F.col("order_id").isNotNull() & (F.col("order_id") != ""))
                 .select("order_id").join(orders.select("order_id"), "order_id", "left_semi")
                 .distinct().withColumn("settled", F.lit(True)))
    still_open = F.when(F.col("settled").isNull(), F.col("orders")).otherwise(0)
    return (orders.join(recharged, "order_id", "left").groupBy("province")
            .agg(F.sum("orders").cast("bigint").alias("order_count"),
                 F.sum(still_open).cast("bigint").alias("unmatched_count")))
