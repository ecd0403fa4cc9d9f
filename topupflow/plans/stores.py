"""Batch jobs that write the serving stores and return what they hold after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators import reports, windows
from topupflow.operators.normalize import OVERVIEW_COLUMNS, TOTALS_COLUMNS, WINDOW_COLUMNS
from topupflow.plans.data import EVENTS_CTES_SQL, TopupData
from topupflow.session import new_work_dir, run_concurrently
from topupflow.sinks import serving
from topupflow.sinks.store import KeyedStore
from topupflow.sources import tables


def _seeded_store(spark: SparkSession, data: TopupData, table: str, keys, schema,
                  stores_root: str | None) -> KeyedStore:
    root = stores_root or new_work_dir(spark, "stores")
    store = KeyedStore(spark, f"{root.rstrip('/')}/{table}", keys, schema)
    if store.latest_version() is None:
        store.seed(data.table(table))
    return store


def publish_overview(spark: SparkSession, data_dir: str, stores_root: str | None = None) -> DataFrame:
    """Set the overview keys in the key-value store; returns the store after.

    Order figures are set once there is an order and the recharge count once
    there is a recharge; other keys keep their values.
    """
    data = TopupData(spark, data_dir)
    store = _seeded_store(spark, data, tables.OVERVIEW_STORE, ["key"], serving.OVERVIEW_SCHEMA,
                          stores_root)
    overview = reports.business_overview(data.plain_events(OVERVIEW_COLUMNS))
    store.merge(serving.overview_updates(overview), prune=False)
    return store.read()


def _upsert(spark: SparkSession, data: TopupData, table: str, keys, schema, rows: DataFrame,
            prune: bool, stores_root: str | None) -> DataFrame:
    store = _seeded_store(spark, data, table, keys, schema, stores_root)
    store.merge(rows, prune=prune)
    return store.read()


def upsert_failed(spark: SparkSession, data_dir: str, prune: bool = True,
                  stores_root: str | None = None) -> DataFrame:
    """Write the failures-by-province snapshot into its keyed store."""
    data = TopupData(spark, data_dir)
    as_of = data.default_as_of or 0
    failed = windows.failed_by_province(
        data.events(as_of - 3_600_000_000, as_of, WINDOW_COLUMNS), as_of)
    return _upsert(spark, data, tables.FAILED_STORE, ["province"], serving.FAILED_SCHEMA,
                   serving.failed_rows(failed), prune, stores_root)


def upsert_top_provinces(spark: SparkSession, data_dir: str, prune: bool = True,
                         stores_root: str | None = None) -> DataFrame:
    """Write the top-provinces snapshot with one-decimal rate text into its store."""
    data = TopupData(spark, data_dir)
    top = reports.top_province_success(data.events(columns=TOTALS_COLUMNS))
    return _upsert(spark, data, tables.TOP_STORE, ["province"], serving.TOP_SCHEMA,
                   serving.top_rows(top), prune, stores_root)


def upsert_hourly_profile(spark: SparkSession, data_dir: str, prune: bool = True,
                          stores_root: str | None = None) -> DataFrame:
    """Write the hourly recharge profile into its keyed store."""
    data = TopupData(spark, data_dir)
    hourly = reports.hourly_recharge_profile(data.events(columns=TOTALS_COLUMNS))
    return _upsert(spark, data, tables.HOURLY_STORE, ["hour"], serving.HOURLY_SCHEMA,
                   serving.hourly_rows(hourly), prune, stores_root)


def upsert_last_minute(spark: SparkSession, data_dir: str, prune: bool = True,
                       stores_root: str | None = None) -> DataFrame:
    """Write the last-minute recharge view into its keyed store."""
    data = TopupData(spark, data_dir)
    as_of = data.default_as_of or 0
    last_minute = windows.recharges_last_minute(
        data.events(as_of - 60_000_000, as_of, WINDOW_COLUMNS), as_of)
    return _upsert(spark, data, tables.LAST_MINUTE_STORE, ["province"],
                   serving.LAST_MINUTE_SCHEMA, serving.last_minute_rows(last_minute), prune,
                   stores_root)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a small intermediate table and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_reports(spark: SparkSession, data_dir: str, stores_root: str | None = None) -> DataFrame:
    """Batch run of the five reports over the whole landed log.

    The running totals come from one (service, province, hour) aggregate of
    all events, and the windows from the last hour of records only (the time
    filter reaches the scan). Those aggregates are bounded by provinces and
    hours, so they are written as small tables in the run's folder and every
    report reads them from there. The stores start from their existing
    contents, are written once, and the reports come back as (report, key,
    metric, value) rows read from the stores.
    """
    data = TopupData(spark, data_dir)
    root = (stores_root or new_work_dir(spark, "stores")).rstrip("/")
    stores = serving.ServingStores.at(spark, root)
    if stores.failed.latest_version() is None:
        stores.seed(data.table(tables.OVERVIEW_STORE), data.table(tables.FAILED_STORE),
                    data.table(tables.TOP_STORE), data.table(tables.HOURLY_STORE),
                    data.table(tables.LAST_MINUTE_STORE))
    version = stores.failed.next_version()
    work = f"{root}/_work/v{version}"
    as_of = data.default_as_of or 0
    totals, hour_counts, minute_counts = run_concurrently([
        lambda: _written(reports.business_totals_by_province_hour(
            data.events(columns=TOTALS_COLUMNS)),
                         f"{work}/totals"),
        lambda: _written(windows.window_counts(data.events(as_of - 3_600_000_000, as_of,
                                                           WINDOW_COLUMNS),
                                               as_of, 3600), f"{work}/last_hour"),
        lambda: _written(windows.window_counts(data.events(as_of - 60_000_000, as_of,
                                                           WINDOW_COLUMNS),
                                               as_of, 60), f"{work}/last_minute"),
    ])
    overview = reports.overview_from_totals(totals)
    stores.publish(
        version, overview=overview,
        failed=windows.failed_from_counts(hour_counts),
        top=reports.top_success_from_counts(reports.province_counts_from_totals(totals)),
        hourly=reports.hourly_from_totals(totals),
        last_minute=windows.last_minute_from_counts(minute_counts), prune=True)
    return serving.report_rows(
        overview_set=serving.overview_updates(overview),
        failed=stores.failed.read(version), top=stores.top.read(version),
        hourly=stores.hourly.read(version), last_minute=stores.last_minute.read(version))


# DuckDB SQL: the five reports over ``EVENTS_CTES_SQL``, then the stores after
# a write (snapshots replace a keyed store; the overview sets its keys).
FIVE_REPORTS_CTES_SQL = EVENTS_CTES_SQL + """,
overview AS (
    SELECT count_if(is_order) AS order_count,
           coalesce(sum(CASE WHEN is_order THEN fee_fen END), 0) AS order_amount_fen,
           count_if(is_recharge) AS recharge_count
    FROM classified
),
overview_set AS (
    SELECT '充值订单量' AS key, order_count::VARCHAR AS value FROM overview WHERE order_count > 0
    UNION ALL
    SELECT '充值金额', order_amount_fen::VARCHAR FROM overview WHERE order_count > 0
    UNION ALL
    SELECT '充值成功数', recharge_count::VARCHAR FROM overview WHERE recharge_count > 0
),
province_counts AS (
    SELECT province, count_if(is_order) AS orders, count_if(is_recharge) AS recharges
    FROM classified GROUP BY province
),
top AS (
    SELECT province, orders AS order_count, (20 * recharges + orders) // (2 * orders) AS tenths
    FROM (SELECT * FROM province_counts WHERE orders > 0
          ORDER BY orders DESC, province ASC LIMIT 10)
    WHERE recharges > 0
),
hourly AS (
    SELECT hour, sum(fee_fen) AS amount_fen, count(*) AS recharge_count
    FROM classified WHERE is_recharge GROUP BY hour
),
windowed AS (
    SELECT c.*, epoch_us(c.arrival_ts) AS us, a.tick FROM classified c, as_of a
),
failed AS (
    SELECT province, count_if(is_order) - count_if(is_recharge) AS failed_count FROM windowed
    WHERE us >= tick - 3600000000 AND us < tick GROUP BY province
    HAVING count_if(is_order) > 0 AND count_if(is_recharge) > 0
),
last_minute AS (
    SELECT province, sum(fee_fen) AS amount_fen, count(*) AS recharge_count FROM windowed
    WHERE is_recharge AND us >= tick - 60000000 AND us < tick GROUP BY province
),
report_rows AS (
    SELECT 'overview' AS report, key, 'value' AS metric, value FROM overview_set
    UNION ALL
    SELECT 'failed', province, 'payfailed', failed_count::VARCHAR FROM failed
    UNION ALL
    SELECT 'top', province, 'total_pay', order_count::VARCHAR FROM top
    UNION ALL
    SELECT 'top', province, 'success_rate', (tenths // 10)::VARCHAR || '.' || (tenths % 10)::VARCHAR
    FROM top
    UNION ALL
    SELECT 'hourly', hour, 'total_pay', amount_fen::VARCHAR FROM hourly
    UNION ALL
    SELECT 'hourly', hour, 'total_fee', recharge_count::VARCHAR FROM hourly
    UNION ALL
    SELECT 'last_minute', province, 'total_pay', amount_fen::VARCHAR FROM last_minute
    UNION ALL
    SELECT 'last_minute', province, 'total_fee', recharge_count::VARCHAR FROM last_minute
)
"""

PUBLISH_OVERVIEW_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT key, value FROM overview_set
UNION ALL
SELECT key, value FROM overview_kv WHERE key NOT IN (SELECT key FROM overview_set)
"""

UPSERT_FAILED_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT province, failed_count::BIGINT AS payfailed FROM failed
"""

UPSERT_TOP_PROVINCES_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT province, order_count::BIGINT AS total_pay,
       (tenths // 10)::VARCHAR || '.' || (tenths % 10)::VARCHAR AS success_rate
FROM top
"""

UPSERT_HOURLY_PROFILE_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT hour, amount_fen::BIGINT AS total_pay, recharge_count::BIGINT AS total_fee FROM hourly
"""

UPSERT_LAST_MINUTE_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT province, amount_fen::BIGINT AS total_pay, recharge_count::BIGINT AS total_fee
FROM last_minute
"""

BATCH_REPORTS_SQL = FIVE_REPORTS_CTES_SQL + """
SELECT report, key, metric, value FROM report_rows
"""
