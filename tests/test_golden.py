"""Small hand-built logs with known answers: window bounds, defaults, lookups."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from topupflow.operators import reports, windows
from topupflow.operators.normalize import normalize_events
from topupflow.sources.dimension import province_dimension
from topupflow.sources.kafka import KAFKA_ENVELOPE_SCHEMA, as_source_rows

UTC = dt.timezone.utc
AS_OF = windows.to_micros(dt.datetime(2024, 2, 1, 2, 0, 0, tzinfo=UTC))

# Made-up log rows for the test: arrival time (hh:mm:ss.mmm on 2024-02-01 UTC)
# and the fields present; row 13 is deliberately malformed JSON.
GOLDEN = [
    ("00:59:59.999", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="100", chargefee="1000")),
    ("01:00:00.000", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="100", chargefee="2000")),
    ("01:30:00.000", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="100")),
    ("01:30:00.000", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="200", chargefee="3000")),
    ("01:30:00.000", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="300", chargefee="500")),
    ("01:30:00.000", dict(serviceName="payNotifyReq", bussinessRst="9999", provinceCode="100", chargefee="700")),
    ("01:30:00.000", dict(serviceName="payNotifyReq", bussinessRst="0000", provinceCode="999", chargefee="100")),
    ("01:58:59.999", dict(serviceName="sendRechargeReq", bussinessRst="0000", retMsg="成功", provinceCode="100",
                          chargefee="2000", startReqTime="20240201095859000", endReqTime="20240201095859250")),
    ("01:59:00.000", dict(serviceName="sendRechargeReq", bussinessRst="0000", retMsg="成功", provinceCode="200",
                          chargefee="3000", startReqTime="20240201095858000", endReqTime="20240201095859500")),
    ("01:59:30.000", dict(serviceName="sendRechargeReq", bussinessRst="9999", retMsg="成功", provinceCode="200",
                          chargefee="1000", startReqTime="20240131090000000", endReqTime="20240131090000100")),
    ("01:59:30.000", dict(serviceName="sendRechargeReq", bussinessRst="0000", retMsg="成功", provinceCode="400",
                          chargefee="400")),
    ("01:59:40.000", dict(serviceName="sendRechargeReq", bussinessRst="0000", retMsg="接口调用成功",
                          provinceCode="100", chargefee="900")),
    ("01:59:50.000", None),
    ("02:00:00.000", dict(serviceName="sendRechargeReq", bussinessRst="0000", retMsg="成功", chargefee="100",
                          startReqTime="20240201100000000", endReqTime="20240201100000050")),
]

# Made-up dimension lines for the test.
DIMENSION_LINES = ["100 Alpha", "200 Beta", "300 Gamma", "400 Delta"]


def _arrival(hms: str) -> dt.datetime:
    h, m, rest = hms.split(":")
    s, ms = rest.split(".")
    return dt.datetime(2024, 2, 1, int(h), int(m), int(s), int(ms) * 1000, tzinfo=UTC)


def envelope(spark, payloads, topic="t", partition=0):
    """Envelope rows for (arrival, payload text or bytes) pairs, offsets 0..n-1."""
    rows = []
    for offset, (arrival, payload) in enumerate(payloads):
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        rows.append((None, value, topic, partition, offset, arrival, 0))
    return as_source_rows(spark.createDataFrame(rows, KAFKA_ENVELOPE_SCHEMA))


def dimension(spark, lines):
    return province_dimension(spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(lines)], "line_no bigint, value string"))


@pytest.fixture(scope="module")
def golden_events(spark):
    payloads = [(_arrival(t), "{broken" if f is None else json.dumps(f, ensure_ascii=False))
                for t, f in GOLDEN]
    return normalize_events(envelope(spark, payloads), dimension(spark, DIMENSION_LINES)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_overview_excludes_bad_and_unsuccessful_rows(golden_events):
    assert rows(reports.business_overview(golden_events),
                "order_count", "order_amount_fen", "recharge_count") == [(6, 6600, 5)]


def test_top_provinces_cut_before_dropping_those_without_recharges(golden_events):
    got = rows(reports.top_province_success(golden_events), "province", "order_count", "success_rate")
    assert got == sorted([("Alpha", 3, 0.3), ("Beta", 1, 2.0), ("未知省份", 1, 1.0)])


def test_failed_window_bounds_and_negative_values(golden_events):
    got = rows(windows.failed_by_province(golden_events, AS_OF), "province", "failed_count")
    assert got == [("Alpha", 1), ("Beta", -1)]


def test_hourly_profile_defaults_and_merged_dates(golden_events):
    got = rows(reports.hourly_recharge_profile(golden_events), "hour", "amount_fen", "recharge_count")
    assert got == [("08", 400, 1), ("09", 6000, 3), ("10", 100, 1)]


def test_last_minute_window_bounds(golden_events):
    got = rows(windows.recharges_last_minute(golden_events, AS_OF), "province", "amount_fen",
               "recharge_count")
    assert got == [("Beta", 4000, 2), ("Delta", 400, 1)]


def test_durations_and_reject_reason(golden_events):
    got = dict(rows(golden_events, "offset", "duration_ms"))
    assert {k: v for k, v in got.items() if v} == {7: 250, 8: 1500, 9: 100, 13: 50}
    reasons = dict(rows(golden_events, "offset", "reject_reason"))
    assert reasons[12] == "bad_json" and sum(r is not None for r in reasons.values()) == 1


def test_panes_sum_to_the_windows(golden_events):
    panes = windows.province_panes(golden_events)
    from_panes = windows.failed_from_counts(windows.counts_from_panes(panes, AS_OF, 3600))
    assert rows(from_panes, "province", "failed_count") == [("Alpha", 1), ("Beta", -1)]


def test_every_tick_equals_single_ticks(golden_events):
    panes = windows.province_panes(golden_events)
    first = windows.to_micros(dt.datetime(2024, 2, 1, 1, 0, 0, tzinfo=UTC))
    last = windows.to_micros(dt.datetime(2024, 2, 1, 2, 0, 6, tzinfo=UTC))
    every = windows.failed_by_province_backfill(panes, first, last).cache()
    for tick in (first, AS_OF - 6_000_000, AS_OF, last):
        one = rows(windows.failed_by_province(golden_events, tick), "province", "failed_count")
        at = every.where(F.col("as_of") == F.timestamp_micros(F.lit(tick)))
        assert rows(at, "province", "failed_count") == one
    minute = windows.recharges_last_minute_backfill(panes, first, last).cache()
    for tick in (AS_OF - 60_000_000, AS_OF - 6_000_000, AS_OF, last):
        one = rows(windows.recharges_last_minute(golden_events, tick), "province", "amount_fen")
        at = minute.where(F.col("as_of") == F.timestamp_micros(F.lit(tick)))
        assert rows(at, "province", "amount_fen") == one


def test_service_counts_admit_every_payment_notice(golden_events):
    got = rows(reports.service_counts(golden_events), "service_name", "event_count")
    assert got == [("payNotifyReq", 7), ("sendRechargeReq", 5)]


def test_running_totals_roll_up_to_the_reports(golden_events):
    totals = reports.business_totals_by_province_hour(golden_events)
    assert rows(reports.overview_from_totals(totals),
                "order_count", "order_amount_fen", "recharge_count") == [(6, 6600, 5)]
    assert rows(reports.hourly_from_totals(totals), "hour", "amount_fen", "recharge_count") == \
        [("08", 400, 1), ("09", 6000, 3), ("10", 100, 1)]
    top = reports.top_success_from_counts(reports.province_counts_from_totals(totals))
    assert rows(top, "province", "order_count", "success_rate") == \
        sorted([("Alpha", 3, 0.3), ("Beta", 1, 2.0), ("未知省份", 1, 1.0)])
