"""Streaming jobs end to end over small landing folders the tests write."""

from __future__ import annotations

import datetime as dt
import json
import time

from topupflow.operators import reports, windows
from topupflow.operators.normalize import file_events, normalize_events
from topupflow.session import new_work_dir
from topupflow.sinks import serving
from topupflow.sinks.serving import ServingStores
from topupflow.sources.kafka import KAFKA_ENVELOPE_SCHEMA, read_landed_stream
from topupflow.streaming.files import FileReplayReports, read_log_file_stream
from topupflow.streaming.overdue import OverdueOrders
from tests.test_golden import dimension

T0 = dt.datetime(2024, 2, 1, 1, 0, tzinfo=dt.timezone.utc)
LINES = ["100 A", "200 B"]


def _payload(i: int) -> bytes:
    """Made-up log records for the test: orders, recharges and a bad one."""
    if i % 17 == 0:
        return b"{broken"
    kind = i % 3
    record = {"provinceCode": ("100", "200", "999")[i % 3], "chargefee": str(100 + i),
              "startReqTime": f"202402010{i % 10}0000000"}
    if kind == 0:
        record.update(serviceName="payNotifyReq", bussinessRst="0000")
    elif kind == 1:
        record.update(serviceName="sendRechargeReq", retMsg="成功")
    else:
        record.update(serviceName="payNotifyReq", bussinessRst="9999")
    return json.dumps(record, ensure_ascii=False).encode()


def _rows(lo: int, hi: int):
    return [(None, _payload(i), "t", i % 2, i, T0 + dt.timedelta(seconds=7 * i), 0)
            for i in range(lo, hi)]


def _stage(spark, folder: str, rows, name: str) -> None:
    spark.createDataFrame(rows, KAFKA_ENVELOPE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/{name}")
    time.sleep(0.05)


def _expected(spark, rows):
    records = spark.createDataFrame(rows, KAFKA_ENVELOPE_SCHEMA).withColumnRenamed(
        "timestamp", "arrival_ts")
    events = normalize_events(records, dimension(spark, LINES)).cache()
    newest = max(r[5] for r in rows)
    as_of = windows.to_micros(newest)
    as_of = as_of - as_of % 6_000_000 + 6_000_000
    return serving.report_rows(
        overview_set=serving.overview_updates(reports.business_overview(events)),
        failed=serving.failed_rows(windows.failed_by_province(events, as_of)),
        top=serving.top_rows(reports.top_province_success(events)),
        hourly=serving.hourly_rows(reports.hourly_recharge_profile(events)),
        last_minute=serving.last_minute_rows(windows.recharges_last_minute(events, as_of)))


def _run(spark, job, landing):
    job.run(read_landed_stream(spark, landing, max_files_per_trigger=1), landed=True)


def test_file_replay_equals_batch(spark):
    root = new_work_dir(spark, "files-test")
    landing = f"{root}/landing"
    lines = [_payload(i).decode() for i in range(60)]
    # Made-up archived lines: blanks, a carriage-return ending and a repeat.
    lines[5] = lines[5] + "\r"
    lines.insert(10, "   ")
    lines.insert(20, lines[19])
    for name, part in (("one", lines[:30]), ("two", lines[30:])):
        spark.createDataFrame([(v,) for v in part], "value string").coalesce(1) \
            .write.text(f"{landing}/{name}")
        time.sleep(0.05)
    job = FileReplayReports(spark, dimension(spark, LINES), f"{root}/checkpoint",
                            ServingStores.at(spark, f"{root}/stores"))
    query = job.start(read_log_file_stream(spark, landing, max_files_per_trigger=1),
                      available_now=True)
    query.awaitTermination()
    table = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)],
                                  "file_name string, line_no bigint, value string")
    from topupflow.sources.logfiles import log_file_scan
    events = file_events(log_file_scan(table), dimension(spark, LINES))
    expected = serving.report_rows(
        overview_set=serving.overview_updates(reports.business_overview(events)),
        top=serving.top_rows(reports.top_province_success(events)),
        hourly=serving.hourly_rows(reports.hourly_recharge_profile(events)))
    assert sorted(tuple(r) for r in job.report_rows().collect()) == \
        sorted(tuple(r) for r in expected.collect())


def test_late_recharges_withdraw_alerts_in_any_order_and_after_a_restart(spark):
    def record(offset, minute, order_id, recharge=False):
        # Made-up orders and recharges for the test.
        fields = {"serviceName": "sendRechargeReq", "retMsg": "成功"} if recharge else \
            {"serviceName": "payNotifyReq", "bussinessRst": "0000", "chargefee": "100", "provinceCode": "100"}
        value = json.dumps(fields | ({"orderId": order_id} if order_id is not None else {}), ensure_ascii=False)
        return (None, value.encode(), "t", 0, offset, T0 + dt.timedelta(minutes=minute), 0)

    rows = [record(0, 0, "a"), record(1, 0, "b"), record(2, 0, "c"), record(3, 60, "b", True), record(4, 61, "c", True),
            record(5, 0, ""), record(6, 0, None), record(7, 0, "", True), record(8, 90, "d"), record(9, 125, "e", True),
            record(10, 66, "e"), record(11, 5, "e")]
    for parts in ((rows[:6], rows[6:]), (rows[6:] + rows[:1], rows[:6])):
        root = new_work_dir(spark, "overdue-test")
        job = OverdueOrders(spark, dimension(spark, LINES), f"{root}/checkpoint")
        for name, part in zip("ab", parts):
            _stage(spark, f"{root}/landing", part, name)
            job = OverdueOrders(spark, dimension(spark, LINES), f"{root}/checkpoint")
            job.start(read_landed_stream(spark, f"{root}/landing"), available_now=True).awaitTermination()
        as_of = windows.to_micros(T0 + dt.timedelta(minutes=130))
        alerts = job.write_alerts(as_of)
        assert sorted((r["offset"], r["order_id"]) for r in alerts.collect()) == \
            [(0, "a"), (2, "c"), (5, ""), (6, ""), (11, "e")]
