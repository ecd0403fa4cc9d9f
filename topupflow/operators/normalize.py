"""Typed events from parsed log records, with defaults and reject reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions.expressions import (
    fee_fen, fee_is_valid, request_hour, time_is_invalid, time_millis,
)
from topupflow.functions.fields import BAD_FEE, BAD_JSON, BAD_TIME, EVENT_FIELDS
from topupflow.operators.copies import once_per_record
from topupflow.operators.joins import enrich_province
from topupflow.operators.parse import FILE_IDENTITY, KAFKA_IDENTITY, parse_payloads
from topupflow.sources.kafka import distinct_records

EVENT_COLUMNS = (
    "topic", "partition", "offset", "arrival_ts", "service_name", "fee_fen",
    "province_code", "province", "gateway_id", "duration_ms", "hour",
    "result_code", "result_msg", "reject_reason",
)


def request_duration() -> Column:
    """End minus start time in ms; NULL when either present time is invalid."""
    return time_millis(F.col("endReqTime")) - time_millis(F.col("startReqTime"))


def reject_reason() -> Column:
    """First reason that makes a parsed record unusable, else NULL."""
    return (F.when(F.col("bad_json"), F.lit(BAD_JSON))
            .when(~fee_is_valid(F.col("chargefee")), F.lit(BAD_FEE))
            .when(time_is_invalid(F.col("startReqTime")) | time_is_invalid(F.col("endReqTime")),
                  F.lit(BAD_TIME)))


def event_fields(identity: Sequence[str], order_id: bool = False) -> list[Column]:
    """Event columns (without the province name) over parsed record columns;
    with ``order_id`` also the record's order identifier as written."""
    return [
        *[F.col(c) for c in identity],
        *([F.col("orderId").alias("order_id")] if order_id else []),
        F.coalesce(F.col("serviceName"), F.lit("")).alias("service_name"),
        fee_fen(F.col("chargefee")).alias("fee_fen"),
        F.coalesce(F.col("provinceCode"), F.lit("")).alias("province_code"),
        F.coalesce(F.col("gateway_id"), F.lit("")).alias("gateway_id"),
        request_duration().alias("duration_ms"),
        request_hour(F.col("startReqTime")).alias("hour"),
        F.coalesce(F.col("bussinessRst"), F.lit("")).alias("result_code"),
        F.coalesce(F.col("retMsg"), F.lit("")).alias("result_msg"),
        reject_reason().alias("reject_reason"),
    ]


# The event columns the running-total reports read, and those the windows read.
TOTALS_COLUMNS = ("service_name", "fee_fen", "province", "hour", "result_code", "result_msg",
                  "reject_reason")
WINDOW_COLUMNS = ("arrival_ts",) + TOTALS_COLUMNS
OVERVIEW_COLUMNS = ("service_name", "fee_fen", "result_code", "result_msg", "reject_reason")


def unenriched_events(records: DataFrame, identity: Sequence[str] = KAFKA_IDENTITY,
                      dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Events before the province lookup, one per record.

    Only the eight fields the events need are parsed (and the order id when
    ``columns`` asks for ``order_id``). With ``columns`` the projection keeps
    just the record's identity and those columns, and copies of a Kafka record
    collapse after it, so the shuffle carries only what a report reads. Whole
    events are wide, so without ``columns`` copies go first, by their keys.
    """
    if dedupe and columns is None:
        records, dedupe = once_per_record(records), False
    with_order = columns is not None and "order_id" in columns
    fields = EVENT_FIELDS + ("orderId",) if with_order else EVENT_FIELDS
    events = parse_payloads(records, fields, identity).select(
        *event_fields(identity, order_id=with_order))
    if columns is not None:
        wanted = ["province_code" if c == "province" else c for c in columns]
        keys = ["topic", "partition", "offset"] if dedupe else list(identity)
        events = events.select(*dict.fromkeys(
            c for c in keys + wanted if c in events.columns))
    if dedupe:
        events = distinct_records(events)
    return events


def normalize_events(records: DataFrame, dimension: DataFrame, dedupe: bool = True,
                     columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Typed, province-enriched events, one per Kafka record.

    ``records`` are envelope rows with ``arrival_ts``. Absent text fields
    become '', an absent fee 0, absent times the format's default time.
    Rejected records are kept with their ``reject_reason`` set, and every
    report excludes them. ``columns`` chooses the event columns returned
    (all by default); fewer columns make the de-duplication cheaper.
    """
    events = unenriched_events(records, KAFKA_IDENTITY, dedupe,
                               None if tuple(columns) == EVENT_COLUMNS else columns)
    if "province" in columns:
        events = enrich_province(events, dimension)
    return events.select(*columns)


def request_summary(lines: DataFrame) -> DataFrame:
    """Per archived log line: service, message, raw province code, gateway,
    duration and reject reason; no province lookup."""
    events = unenriched_events(lines, FILE_IDENTITY, dedupe=False)
    return events.select("file_name", "line_no", "service_name", "result_msg",
                         "province_code", "gateway_id", "duration_ms", "reject_reason")


def file_events(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Events built from archived log lines, as from Kafka records."""
    events = unenriched_events(lines, FILE_IDENTITY, dedupe=False)
    return enrich_province(events, dimension)


def reject_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be used, with their first reject reason and raw payload.

    One pass: the payload rides along the narrow parse and is kept only on
    rejected rows, which are filtered before copies of a record collapse, so
    only those few rows carry a payload through the shuffle.
    """
    parsed = parse_payloads(records, EVENT_FIELDS, KAFKA_IDENTITY, keep=("value",))
    flagged = parsed.select(*KAFKA_IDENTITY, reject_reason().alias("reject_reason"), "value")
    return distinct_records(flagged.where(F.col("reject_reason").isNotNull()))


def timed_requests(records: DataFrame) -> DataFrame:
    """Usable records whose start and end request times are both present:
    service, gateway and duration in ms, one row per Kafka record."""
    parsed = parse_payloads(records, EVENT_FIELDS, KAFKA_IDENTITY)
    both_times = F.col("startReqTime").isNotNull() & F.col("endReqTime").isNotNull()
    rows = (parsed.where(both_times)
            .select("topic", "partition", "offset",
                    F.coalesce(F.col("serviceName"), F.lit("")).alias("service_name"),
                    F.coalesce(F.col("gateway_id"), F.lit("")).alias("gateway_id"),
                    request_duration().alias("duration_ms"),
                    reject_reason().alias("reject_reason"))
            .where(F.col("reject_reason").isNull())
            .drop("reject_reason"))
    return distinct_records(rows)
