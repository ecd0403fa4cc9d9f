"""Batch jobs for the running-total reports and the event filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.functions.fields import TOP_N
from topupflow.operators import reports
from topupflow.operators.normalize import OVERVIEW_COLUMNS, TOTALS_COLUMNS, timed_requests
from topupflow.plans.data import EVENTS_CTES_SQL, TopupData


def successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that are successful orders."""
    return reports.successful_orders(TopupData(spark, data_dir).events())


def successful_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that are successful recharges."""
    return reports.successful_recharges(TopupData(spark, data_dir).events())


def business_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that are orders or recharges."""
    return reports.business_events(TopupData(spark, data_dir).events())


def service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and count of orders and recharges per service."""
    return reports.service_totals(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS))


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, order amount and recharge count, as one row."""
    return reports.business_overview(TopupData(spark, data_dir).plain_events(OVERVIEW_COLUMNS))


def business_totals_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running amount and count per (service, province, hour)."""
    return reports.business_totals_by_province_hour(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS))


def province_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per province."""
    return reports.province_order_totals(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS))


def province_recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge count per province."""
    return reports.province_recharge_totals(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS))


def hourly_recharge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge amount and count by hour of day."""
    return reports.hourly_recharge_profile(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS))


def top_provinces(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The provinces with most orders."""
    return reports.top_provinces(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS), n)


def top_province_success(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Flagship: top provinces by orders with their recharge success rate."""
    return reports.top_province_success(TopupData(spark, data_dir).events(columns=TOTALS_COLUMNS), n)


def request_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request duration percentiles per service and payment gateway."""
    return reports.request_duration_profile(timed_requests(TopupData(spark, data_dir).records()))


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment notices (any code) and recharges per service, over Kafka records."""
    events = TopupData(spark, data_dir).plain_events(
        ("service_name", "result_msg", "reject_reason"))
    return reports.service_counts(events)


# DuckDB SQL stating each report over the events of ``EVENTS_CTES_SQL``.
SUCCESSFUL_RECHARGES_SQL = EVENTS_CTES_SQL + """
SELECT topic, "partition", "offset", arrival_ts, service_name, fee_fen, province_code, province,
       gateway_id, duration_ms, hour, result_code, result_msg, reject_reason
FROM classified WHERE is_recharge
"""

SERVICE_TOTALS_SQL = EVENTS_CTES_SQL + """
SELECT service_name, sum(fee_fen)::BIGINT AS amount_fen, count(*)::BIGINT AS event_count
FROM classified WHERE is_order OR is_recharge GROUP BY service_name
"""

BUSINESS_OVERVIEW_SQL = EVENTS_CTES_SQL + """
SELECT count_if(is_order)::BIGINT AS order_count,
       coalesce(sum(CASE WHEN is_order THEN fee_fen END), 0)::BIGINT AS order_amount_fen,
       count_if(is_recharge)::BIGINT AS recharge_count
FROM classified
"""

BUSINESS_TOTALS_BY_PROVINCE_HOUR_SQL = EVENTS_CTES_SQL + """
SELECT service_name, province, hour, sum(fee_fen)::BIGINT AS amount_fen,
       count(*)::BIGINT AS event_count
FROM classified WHERE is_order OR is_recharge GROUP BY ALL
"""

PROVINCE_ORDER_TOTALS_SQL = EVENTS_CTES_SQL + """
SELECT province, count(*)::BIGINT AS order_count FROM classified WHERE is_order GROUP BY province
"""

PROVINCE_RECHARGE_TOTALS_SQL = EVENTS_CTES_SQL + """
SELECT province, count(*)::BIGINT AS recharge_count
FROM classified WHERE is_recharge GROUP BY province
"""

HOURLY_RECHARGE_PROFILE_SQL = EVENTS_CTES_SQL + """
SELECT hour, sum(fee_fen)::BIGINT AS amount_fen, count(*)::BIGINT AS recharge_count
FROM classified WHERE is_recharge GROUP BY hour
"""

TOP_PROVINCES_SQL = EVENTS_CTES_SQL + """
SELECT province, count(*)::BIGINT AS order_count
FROM classified WHERE is_order GROUP BY province
ORDER BY order_count DESC, province ASC LIMIT 10
"""

TOP_PROVINCE_SUCCESS_SQL = EVENTS_CTES_SQL + """,
counts AS (
    SELECT province, count_if(is_order) AS orders, count_if(is_recharge) AS recharges
    FROM classified GROUP BY province
),
top AS (
    SELECT * FROM counts WHERE orders > 0 ORDER BY orders DESC, province ASC LIMIT 10
)
SELECT province, orders::BIGINT AS order_count,
       ((20 * recharges + orders) // (2 * orders))::DOUBLE / 10 AS success_rate
FROM top WHERE recharges > 0
"""

SERVICE_COUNTS_SQL = EVENTS_CTES_SQL + """
SELECT service_name, count(*)::BIGINT AS event_count FROM classified
WHERE reject_reason IS NULL
  AND (service_name = 'payNotifyReq' OR (service_name = 'sendRechargeReq' AND result_msg = '成功'))
GROUP BY service_name
"""
