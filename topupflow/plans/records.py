"""Record-level jobs over the landed topic: parsing, normalizing, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions.expressions import request_hour as hour_of
from topupflow.functions.fields import DEFAULT_TOPIC, RECHARGE_SERVICE
from topupflow.operators import parse, joins
from topupflow.operators.normalize import reject_quarantine as quarantine_of
from topupflow.operators.normalize import request_duration as duration_of
from topupflow.plans.data import EVENTS_CTES_SQL, TopupData
from topupflow.session import new_work_dir
from topupflow.sources import kafka, ledger, tables
from topupflow.sources.dimension import province_dimension as build_dimension


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Kafka record with its 26 log fields and the bad-JSON flag."""
    return parse.parse_logs(TopupData(spark, data_dir).records())


def _parsed_fields(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    records = TopupData(spark, data_dir).records()
    return kafka.distinct_records(parse.parse_payloads(records, fields))


def request_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request duration in ms per record (NULL when a present time is invalid)."""
    parsed = _parsed_fields(spark, data_dir, ("startReqTime", "endReqTime"))
    return parsed.select("topic", "partition", "offset", duration_of().alias("duration_ms"))


def request_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-character hour of the request start per record, '08' when absent."""
    parsed = _parsed_fields(spark, data_dir, ("startReqTime",))
    return parsed.select("topic", "partition", "offset",
                         hour_of(F.col("startReqTime")).alias("hour"))


def enrich_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province name per record, with one shared label for unknown codes."""
    data = TopupData(spark, data_dir)
    parsed = _parsed_fields(spark, data_dir, ("provinceCode",))
    coded = parsed.select("topic", "partition", "offset",
                          F.coalesce(F.col("provinceCode"), F.lit("")).alias("province_code"))
    return joins.enrich_province(coded, data.dimension).select(
        "topic", "partition", "offset", "province_code", "province")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, province-enriched events with reject reasons, one per record."""
    return TopupData(spark, data_dir).events()


def reject_quarantine(spark: SparkSession, data_dir: str,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Set aside the records that cannot be used, with the first reason and
    the raw payload, in a quarantine table; returns the table's rows.

    The table is written under ``quarantine_dir`` (by default a new folder
    in the checkpoint root), so the bad records stay available for repair
    while every report excludes them.
    """
    target = f"{(quarantine_dir or new_work_dir(spark, 'quarantine')).rstrip('/')}/rejected"
    quarantine_of(TopupData(spark, data_dir).records()).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def province_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province code-to-name lookup; the last line for a code wins."""
    return build_dimension(tables.read_table(spark, data_dir, tables.PROVINCE_LINES))


def resume_offsets(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Next offset per partition of the topic, from the offset ledger."""
    return ledger.resume_offsets(tables.read_table(spark, data_dir, tables.OFFSET_LEDGER), topic)


def kafka_log_source(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of the topic still to read: from the ledger's offsets, else earliest."""
    return kafka.kafka_log_source(
        tables.read_table(spark, data_dir, tables.TOPUP_LOG),
        tables.read_table(spark, data_dir, tables.OFFSET_LEDGER), topic)


def _distinct_field(spark: SparkSession, data_dir: str, field: str, alias: str,
                    recharges_only: bool = False) -> DataFrame:
    # Copies of a record cannot change a set of distinct values, so no
    # record-level dedup is needed before the distinct.
    fields = (field, "serviceName") if recharges_only and field != "serviceName" else (field,)
    parsed = parse.parse_payloads(TopupData(spark, data_dir).records(), fields)
    if recharges_only:
        parsed = parsed.where(F.col("serviceName") == F.lit(RECHARGE_SERVICE))
    return parsed.select(F.col(field).alias(alias)).distinct()


def distinct_result_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct business result code, NULL included."""
    return _distinct_field(spark, data_dir, "bussinessRst", "result_code")


def distinct_recharge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct business result code among recharge requests."""
    return _distinct_field(spark, data_dir, "bussinessRst", "result_code", recharges_only=True)


def distinct_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct result message, NULL included."""
    return _distinct_field(spark, data_dir, "retMsg", "result_msg")


def distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct service name, NULL included."""
    return _distinct_field(spark, data_dir, "serviceName", "service_name")


# DuckDB SQL for the record-level jobs, over ``EVENTS_CTES_SQL`` where the
# payload is parsed.
REQUEST_DURATION_SQL = EVENTS_CTES_SQL + """
SELECT topic, "partition", "offset", end_ms - start_ms AS duration_ms FROM checked
"""

REQUEST_HOUR_SQL = EVENTS_CTES_SQL + """
SELECT topic, "partition", "offset",
       CASE WHEN startReqTime IS NULL THEN '08' ELSE substr(startReqTime, 9, 2) END AS hour
FROM parsed
"""

ENRICH_PROVINCE_SQL = EVENTS_CTES_SQL + """
SELECT topic, "partition", "offset", province_code, province FROM events
"""

REJECT_QUARANTINE_SQL = EVENTS_CTES_SQL + """
SELECT e.topic, e."partition", e."offset", e.arrival_ts, e.reject_reason, r.value
FROM events e JOIN records r USING (topic, "partition", "offset")
WHERE e.reject_reason IS NOT NULL
"""

PROVINCE_DIMENSION_SQL = """
SELECT t[1] AS province_code, arg_max(t[2], line_no) AS province
FROM (SELECT line_no, string_split(value, ' ') AS t FROM province_lines WHERE value IS NOT NULL)
WHERE len(t) >= 2
GROUP BY 1
"""

RESUME_OFFSETS_SQL = """
SELECT topic, "partition", max(rang_hi)::BIGINT AS next_offset FROM offset_ledger
WHERE topic = 'mobile_topup_log' AND "partition" IS NOT NULL AND rang_hi IS NOT NULL
GROUP BY topic, "partition"
"""

KAFKA_LOG_SOURCE_SQL = """
WITH starts AS (
    SELECT "partition", max(rang_hi) AS next_offset FROM offset_ledger
    WHERE topic = 'mobile_topup_log' AND "partition" IS NOT NULL AND rang_hi IS NOT NULL
    GROUP BY "partition"
)
SELECT DISTINCT t.key, t.value, t.topic, t."partition", t."offset",
       make_timestamp(epoch_us(t."timestamp")) AS arrival_ts
FROM topup_log t LEFT JOIN starts s ON t."partition" = s."partition"
WHERE t.topic = 'mobile_topup_log' AND (s.next_offset IS NULL OR t."offset" >= s.next_offset)
"""

DISTINCT_RESULT_CODES_SQL = EVENTS_CTES_SQL + """
SELECT DISTINCT bussinessRst AS result_code FROM parsed
"""

DISTINCT_RECHARGE_CODES_SQL = EVENTS_CTES_SQL + """
SELECT DISTINCT bussinessRst AS result_code FROM parsed WHERE serviceName = 'sendRechargeReq'
"""

DISTINCT_SERVICES_SQL = EVENTS_CTES_SQL + """
SELECT DISTINCT serviceName AS service_name FROM parsed
"""
