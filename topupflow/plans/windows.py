"""Batch jobs for the trailing-window reports at one tick or at every tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.functions.fields import LAST_HOUR_SECONDS, LAST_MINUTE_SECONDS
from topupflow.operators import windows
from topupflow.operators.normalize import WINDOW_COLUMNS
from topupflow.plans.data import EVENTS_CTES_SQL, TopupData


def _window_events(data: TopupData, as_of: int | None, seconds: int):
    """Events of one window; the time filter is pushed into the scan."""
    as_of = data.default_as_of if as_of is None else windows.to_micros(as_of)
    if as_of is None:
        as_of = 0
    return data.events(as_of - seconds * 1_000_000, as_of, WINDOW_COLUMNS), as_of


def orders_last_hour(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Orders per province over the trailing 60 minutes of arrival time."""
    events, tick = _window_events(TopupData(spark, data_dir), as_of, LAST_HOUR_SECONDS)
    return windows.orders_last_hour(events, tick)


def recharges_last_hour(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recharges per province over the trailing 60 minutes of arrival time."""
    events, tick = _window_events(TopupData(spark, data_dir), as_of, LAST_HOUR_SECONDS)
    return windows.recharges_last_hour(events, tick)


def failed_by_province(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Orders minus recharges per province over the trailing 60 minutes."""
    events, tick = _window_events(TopupData(spark, data_dir), as_of, LAST_HOUR_SECONDS)
    return windows.failed_by_province(events, tick)


def recharges_last_minute(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recharge amount and count per province over the trailing minute."""
    events, tick = _window_events(TopupData(spark, data_dir), as_of, LAST_MINUTE_SECONDS)
    return windows.recharges_last_minute(events, tick)


def unmatched_orders_last_hour(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Orders of the trailing 60 minutes per province, and how many of them
    have no successful recharge of the same order id yet."""
    data = TopupData(spark, data_dir)
    tick = data.default_as_of if as_of is None else windows.to_micros(as_of)
    tick = 0 if tick is None else tick
    # Recharges of any earlier time can settle an order, so all records up
    # to the tick are read; orders are then cut to the window.
    events = data.events(None, tick, ("order_id",) + WINDOW_COLUMNS)
    return windows.unmatched_orders(events, tick)


def province_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, recharges and recharge amount per 6-second pane and province."""
    return windows.province_panes(TopupData(spark, data_dir).events(columns=WINDOW_COLUMNS))


def _backfill(spark: SparkSession, data_dir: str, build) -> DataFrame:
    data = TopupData(spark, data_dir)
    panes = windows.province_panes(data.events(columns=WINDOW_COLUMNS))
    first, last = data.span if data.span is not None else (0, -1)
    return build(panes, first, last)


def failed_by_province_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures by province over the trailing hour at every 6-second tick."""
    return _backfill(spark, data_dir, windows.failed_by_province_backfill)


def recharges_last_minute_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-minute recharge amount and count per province at every 6-second tick."""
    return _backfill(spark, data_dir, windows.recharges_last_minute_backfill)


# DuckDB SQL: trailing windows at the default tick, and at every tick by
# brute force (each tick joined with the panes inside its window).
_WINDOW_COUNTS_SQL = EVENTS_CTES_SQL + """,
win AS (
    SELECT c.*, epoch_us(c.arrival_ts) AS us, a.tick FROM classified c, as_of a
)
"""

ORDERS_LAST_HOUR_SQL = _WINDOW_COUNTS_SQL + """
SELECT province, count(*)::BIGINT AS order_count FROM win
WHERE is_order AND us >= tick - 3600000000 AND us < tick GROUP BY province
"""

RECHARGES_LAST_HOUR_SQL = _WINDOW_COUNTS_SQL + """
SELECT province, count(*)::BIGINT AS recharge_count FROM win
WHERE is_recharge AND us >= tick - 3600000000 AND us < tick GROUP BY province
"""

FAILED_BY_PROVINCE_SQL = _WINDOW_COUNTS_SQL + """
SELECT province, (count_if(is_order) - count_if(is_recharge))::BIGINT AS failed_count FROM win
WHERE us >= tick - 3600000000 AND us < tick GROUP BY province
HAVING count_if(is_order) > 0 AND count_if(is_recharge) > 0
"""

RECHARGES_LAST_MINUTE_SQL = _WINDOW_COUNTS_SQL + """
SELECT province, sum(fee_fen)::BIGINT AS amount_fen, count(*)::BIGINT AS recharge_count FROM win
WHERE is_recharge AND us >= tick - 60000000 AND us < tick GROUP BY province
"""

PROVINCE_PANES_SQL = EVENTS_CTES_SQL + """
SELECT make_timestamp((epoch_us(arrival_ts) // 6000000) * 6000000) AS pane_start, province,
       count_if(is_order)::BIGINT AS order_count, count_if(is_recharge)::BIGINT AS recharge_count,
       coalesce(sum(CASE WHEN is_recharge THEN fee_fen END), 0)::BIGINT AS recharge_amount_fen
FROM classified WHERE is_order OR is_recharge GROUP BY ALL
"""

_EVERY_TICK_SQL = EVENTS_CTES_SQL + """,
panes AS (
    SELECT epoch_us(arrival_ts) // 6000000 AS p, province,
           count_if(is_order) AS orders, count_if(is_recharge) AS recharges,
           coalesce(sum(CASE WHEN is_recharge THEN fee_fen END), 0) AS amount
    FROM classified WHERE is_order OR is_recharge GROUP BY ALL
),
ticks AS (
    SELECT unnest(range(first_tick // 6000000, tick // 6000000 + 1)) AS t FROM as_of
)
"""

FAILED_BY_PROVINCE_BACKFILL_SQL = _EVERY_TICK_SQL + """
SELECT make_timestamp(t * 6000000) AS as_of, province,
       (sum(orders) - sum(recharges))::BIGINT AS failed_count
FROM ticks JOIN panes ON panes.p >= ticks.t - 600 AND panes.p < ticks.t
GROUP BY t, province HAVING sum(orders) > 0 AND sum(recharges) > 0
"""

RECHARGES_LAST_MINUTE_BACKFILL_SQL = _EVERY_TICK_SQL + """
SELECT make_timestamp(t * 6000000) AS as_of, province, sum(amount)::BIGINT AS amount_fen,
       sum(recharges)::BIGINT AS recharge_count
FROM ticks JOIN panes ON panes.p >= ticks.t - 10 AND panes.p < ticks.t
GROUP BY t, province HAVING sum(recharges) > 0
"""

UNMATCHED_ORDERS_LAST_HOUR_SQL = _WINDOW_COUNTS_SQL + """,
orders AS (
    SELECT order_id, province, count(*) AS n FROM win
    WHERE is_order AND us >= tick - 3600000000 AND us < tick GROUP BY ALL
),
recharged AS (
    SELECT DISTINCT order_id FROM win
    WHERE is_recharge AND us < tick AND order_id IS NOT NULL AND order_id <> ''
)
SELECT province, sum(n)::BIGINT AS order_count,
       coalesce(sum(n) FILTER (WHERE order_id IS NULL
                               OR order_id NOT IN (SELECT order_id FROM recharged)), 0)::BIGINT
           AS unmatched_count
FROM orders GROUP BY province
"""
