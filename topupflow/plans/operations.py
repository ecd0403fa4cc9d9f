"""Jobs for those who run the service: what failed, what does not add up, what was read."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators import audit, failures, orders, parse, privacy
from topupflow.operators.normalize import WINDOW_COLUMNS
from topupflow.plans.data import EVENTS_CTES_SQL, TopupData
from topupflow.session import new_work_dir
from topupflow.sinks.events import EventTable
from topupflow.sources import tables

# Each load reaches back this far, to take up records that landed late.
LOAD_HOURS = 8
OVERLAP_HOURS = 1


def order_reconciliation(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every order id with payments, top-ups and whether they agree.

    The reconciliation is written under ``target_dir``, by default a new working
    folder, divided by status: those who settle orders read the other folders.
    """
    target = f"{(target_dir or new_work_dir(spark, 'orders')).rstrip('/')}/reconciliation"
    settled = orders.reconcile_orders(TopupData(spark, data_dir).records())
    settled.write.partitionBy("status").parquet(target)
    return spark.read.schema(settled.schema).parquet(target)


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments and top-ups by service, gateway and reason."""
    return failures.failure_reasons(failures.attempts(TopupData(spark, data_dir).records()))


def consumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per partition by how often the ledger says they were consumed."""
    data = TopupData(spark, data_dir)
    return audit.consumption_audit(data.table(tables.TOPUP_LOG), data.table(tables.OFFSET_LEDGER))


def event_table_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the log into the event table as scheduled loads do, and return its hours.

    Each run takes the records of some hours and of the hour before, again. The
    last run is made twice, as after a failure that was reported too late.
    """
    data = TopupData(spark, data_dir)
    table = EventTable(spark, f"{(table_dir or new_work_dir(spark, 'events')).rstrip('/')}/events")
    first, last = data.span or (0, 0)
    hour = 3_600_000_000
    starts = list(range(first - hour, last, LOAD_HOURS * hour))
    for start in [*starts, starts[-1]]:
        table.load(data.records(start - OVERLAP_HOURS * hour, start + LOAD_HOURS * hour), data.dimension)
    return table.hours()


def gateway_outages(spark: SparkSession, data_dir: str, min_failures: int = 3) -> DataFrame:
    """Spells in which a payment gateway did nothing but fail."""
    return failures.gateway_outages(failures.attempts(TopupData(spark, data_dir).records()), min_failures)


def failure_hotspots(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The gateways, provinces, channels and servers where failures pile up, alone or in pairs."""
    return failures.failure_hotspots(failures.attempts(TopupData(spark, data_dir).records(), failures.PLACES), n)


def topup_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each province wait between paying and their top-up."""
    return orders.waiting_times(TopupData(spark, data_dir).events(columns=("order_id", *WINDOW_COLUMNS)))


def shareable_log(spark: SparkSession, data_dir: str, secret: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Write a copy of the parsed log without phone numbers and client addresses.

    Without a ``secret`` a new one is drawn and forgotten, so that nobody can link
    this copy's tokens with another's.
    """
    target = f"{(target_dir or new_work_dir(spark, 'shareable')).rstrip('/')}/log"
    parsed = parse.parse_logs(TopupData(spark, data_dir).records())
    privacy.with_tokens(parsed, secret or secrets.token_hex(32)).write.parquet(target)
    return spark.read.parquet(target)


ORDER_RECONCILIATION_SQL = EVENTS_CTES_SQL + """,
sent AS (
    SELECT coalesce(c.order_id, '') AS order_id, c.is_order, r.value, count(*) AS times, any_value(c.fee_fen) AS fee
    FROM classified c JOIN records r USING (topic, "partition", "offset")
    WHERE c.is_order OR c.is_recharge GROUP BY ALL
),
sums AS (
    SELECT order_id, count_if(is_order) AS order_count,
           coalesce(sum(fee) FILTER (is_order), 0)::BIGINT AS order_amount_fen,
           count_if(NOT is_order) AS recharge_count,
           coalesce(sum(fee) FILTER (NOT is_order), 0)::BIGINT AS recharge_amount_fen,
           sum(times - 1)::BIGINT AS repeat_count
    FROM sent GROUP BY order_id
)
SELECT *, CASE WHEN order_id = '' THEN 'no_order_id' WHEN recharge_count = 0 THEN 'unrecharged'
               WHEN order_count = 0 THEN 'unpaid' WHEN order_amount_fen <> recharge_amount_fen THEN 'amount_differs'
               ELSE 'settled' END AS status
FROM sums
"""

CONSUMPTION_AUDIT_SQL = """
WITH ledger AS (
    SELECT * FROM offset_ledger WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND rang_hi IS NOT NULL
),
ends AS (SELECT topic, "partition", max(rang_hi) AS next_offset FROM ledger GROUP BY ALL),
covered AS (
    SELECT r.topic, r."partition", r."offset", count(l.topic) AS cover
    FROM (SELECT DISTINCT topic, "partition", "offset" FROM topup_log) r
    LEFT JOIN ledger l ON l.topic = r.topic AND l."partition" = r."partition"
                      AND l.rang_lo <= r."offset" AND r."offset" < l.rang_hi
    GROUP BY ALL
)
SELECT topic, "partition", any_value(next_offset)::BIGINT AS next_offset,
       count(*) FILTER (cover = 1) AS once_count, count(*) FILTER (cover > 1) AS repeated_count,
       count(*) FILTER (cover = 0 AND "offset" < next_offset) AS missed_count,
       count(*) FILTER (cover = 0 AND ("offset" < next_offset) IS NOT TRUE) AS pending_count
FROM covered FULL JOIN ends USING (topic, "partition") GROUP BY ALL
"""

EVENT_TABLE_LOAD_SQL = EVENTS_CTES_SQL + """
SELECT (arrival_ts + INTERVAL 8 HOUR)::DATE AS arrival_date, hour(arrival_ts + INTERVAL 8 HOUR)::INTEGER AS arrival_hour,
       count_if(reject_reason IS NULL) AS event_count, count_if(reject_reason IS NOT NULL) AS reject_count,
       coalesce(sum(fee_fen) FILTER (reject_reason IS NULL), 0)::BIGINT AS fee_fen
FROM events GROUP BY ALL
"""

GATEWAY_OUTAGES_SQL = EVENTS_CTES_SQL + """,
tried AS (
    SELECT *, NOT (is_order OR is_recharge) AS failed,
           count(*) FILTER (is_order OR is_recharge) OVER (
               PARTITION BY gateway_id ORDER BY arrival_ts, topic, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM classified WHERE reject_reason IS NULL AND service_name IN ('payNotifyReq', 'sendRechargeReq')
),
spells AS (
    SELECT gateway_id, min((arrival_ts, topic, "partition", "offset")) FILTER (failed) AS f,
           max(arrival_ts) FILTER (failed) AS last_failure_at, max(arrival_ts) FILTER (NOT failed) AS recovered_at,
           count(*) FILTER (failed) AS failed_count, (sum(fee_fen) FILTER (failed))::BIGINT AS failed_amount_fen
    FROM tried GROUP BY gateway_id, spell HAVING failed_count >= 3
)
SELECT f[2] AS topic, f[3] AS "partition", f[4] AS "offset", gateway_id, f[1] AS started_at,
       last_failure_at, recovered_at, failed_count, failed_amount_fen
FROM spells
"""

FAILURE_HOTSPOTS_SQL = EVENTS_CTES_SQL + """,
places AS (
    SELECT topic, "partition", "offset", map_from_entries(list((key, v ->> '$'))) AS m
    FROM entries WHERE key IN ('channelCode', 'gateway_id', 'provinceCode', 'serverIp', 'srcChannel', 'sysId')
    GROUP BY ALL
),
names AS (
    SELECT unnest(['channelCode', 'gateway_id', 'provinceCode', 'serverIp', 'srcChannel', 'sysId']) AS name
),
pairs AS (
    SELECT a.name AS field_1, b.name AS field_2 FROM names a JOIN names b ON a.name < b.name
    UNION ALL SELECT name, '' FROM names
),
tried AS (
    SELECT service_name, NOT (is_order OR is_recharge) AS failed, m
    FROM classified LEFT JOIN places USING (topic, "partition", "offset")
    WHERE reject_reason IS NULL AND service_name IN ('payNotifyReq', 'sendRechargeReq')
),
usual AS (SELECT service_name, count_if(failed) / count(*)::DOUBLE AS share FROM tried GROUP BY ALL),
slices AS (
    SELECT service_name, field_1, coalesce(m[field_1], '') AS value_1, field_2, coalesce(m[field_2], '') AS value_2,
           count(*) AS attempt_count, count_if(failed)::BIGINT AS failed_count
    FROM tried, pairs GROUP BY ALL
)
SELECT service_name, field_1, value_1, field_2, value_2, attempt_count, failed_count,
       failed_count - attempt_count * share AS excess_count
FROM slices JOIN usual USING (service_name) WHERE excess_count > 0
QUALIFY row_number() OVER (PARTITION BY service_name
                           ORDER BY excess_count DESC, field_1, value_1, field_2, value_2) <= 10
"""
