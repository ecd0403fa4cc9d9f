"""Single edge cases of parsing, fees, times, the dimension, ranking and stores."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from topupflow.operators import reports
from topupflow.operators.normalize import normalize_events
from topupflow.operators.parse import parse_logs
from topupflow.sinks.store import KeyedStore
from topupflow.session import new_work_dir
from tests.test_golden import dimension, envelope

T0 = dt.datetime(2024, 2, 1, 1, 0, tzinfo=dt.timezone.utc)


def _events(spark, payloads, lines=("100 A",)):
    return normalize_events(envelope(spark, [(T0, p) for p in payloads]), dimension(spark, list(lines)))


def _record(**fields):
    base = {"serviceName": "payNotifyReq", "bussinessRst": "0000", "provinceCode": "100"}
    base.update(fields)
    return json.dumps(base, ensure_ascii=False)


def test_malformed_payloads_are_flagged_not_fatal(spark):
    bad = ["", "   ", "{broken", '{"a":', "[1,2]", '"text"', "42", "{'serviceName':'x'}", None,
           b"\xff\xfe{"]
    parsed = parse_logs(envelope(spark, [(T0, p) for p in bad]))
    got = parsed.select("bad_json", "serviceName").collect()
    assert len(got) == len(bad)
    assert all(r["bad_json"] and r["serviceName"] is None for r in got)


def test_fee_forms(spark):
    good = {"+5": 5, "-5": -5, " 12 ": 12, "0300": 300}
    bad = ["12.5", "1e3", "", "9" * 20, "abc"]
    payloads = [_record(chargefee=v) for v in list(good) + bad]
    payloads.append(_record(chargefee=None))
    payloads.append('{"serviceName":"payNotifyReq","chargefee":1}')
    payloads.append('{"serviceName":"payNotifyReq"}')
    got = sorted((r["offset"], r["fee_fen"], r["reject_reason"])
                 for r in _events(spark, payloads).collect())
    n = len(good)
    assert [g[1] for g in got[:n]] == list(good.values())
    assert all(g[2] == "bad_fee" for g in got[n:n + len(bad)])
    assert [(g[1], g[2]) for g in got[n + len(bad):]] == [(0, None), (1, None), (0, None)]


def test_time_forms(spark):
    bad = ["20241301120000000", "20240101250000000", "20240101120000", "2024010112000000",
           "202401011200000000", "2024-01-01120000", "", "20230229120000000"]
    payloads = [_record(startReqTime=t) for t in bad]
    payloads.append(_record(endReqTime="20170412030030067"))
    payloads.append(_record(startReqTime="20240229120000000", endReqTime="20240229120000500"))
    got = sorted((r["offset"], r["duration_ms"], r["hour"], r["reject_reason"])
                 for r in _events(spark, payloads).collect())
    assert all(g[3] == "bad_time" for g in got[:len(bad)])
    assert got[len(bad)][1:] == (1491937230067, "08", None)
    assert got[len(bad) + 1][1:] == (500, "12", None)


def test_repeated_and_miscased_keys(spark):
    payloads = ['{"serviceName":"x","serviceName":"payNotifyReq","bussinessRst":"0000"}',
                '{"ServiceName":"payNotifyReq","bussinessRst":"0000"}']
    got = sorted((r["offset"], r["service_name"]) for r in _events(spark, payloads).collect())
    assert got == [(0, "payNotifyReq"), (1, "")]


def test_dimension_last_line_wins_and_short_lines_are_skipped(spark):
    dim = dimension(spark, ["100 A", "100 B C", "200", "", "300\tX", "400  Y", None])
    got = sorted((r["province_code"], r["province"]) for r in dim.collect())
    assert got == [("100", "B"), ("400", "")]


def test_copies_of_a_record_count_once(spark):
    payload = _record(chargefee="100")
    records = envelope(spark, [(T0, payload), (T0, payload)])
    doubled = records.unionByName(records)
    events = normalize_events(doubled, dimension(spark, ["100 A"]))
    assert events.count() == 2
    assert reports.business_overview(events).first()["order_count"] == 2


def test_eleventh_province_is_not_promoted(spark):
    payloads, lines = [], []
    for i in range(11):
        code = f"{100 + i}"
        lines.append(f"{code} P{i:02d}")
        payloads += [_record(provinceCode=code)] * (20 - i)
        if i > 0:
            payloads.append(_record(serviceName="sendRechargeReq", retMsg="成功", provinceCode=code))
    events = _events(spark, payloads, lines)
    got = reports.top_province_success(events).collect()
    assert len(got) == 9 and "P00" not in {r["province"] for r in got}


def test_rate_rounds_half_up(spark):
    payloads = [_record()] * 4 + [_record(serviceName="sendRechargeReq", retMsg="成功")]
    got = reports.top_province_success(_events(spark, payloads)).first()
    assert got["success_rate"] == 0.3


def test_store_prune_and_replay(spark):
    root = new_work_dir(spark, "store-test")
    schema = "province string, payfailed bigint"
    store = KeyedStore(spark, f"{root}/s", ["province"], spark.createDataFrame([], schema).schema)
    store.merge(spark.createDataFrame([("A", 1), ("B", 2)], schema))
    store.merge(spark.createDataFrame([("B", 3)], schema))
    store.merge(spark.createDataFrame([("B", 3)], schema))
    assert sorted(tuple(r) for r in store.read().collect()) == [("B", 3)]
    kept = KeyedStore(spark, f"{root}/k", ["province"], store.schema)
    kept.merge(spark.createDataFrame([("A", 1), ("B", 2)], schema))
    kept.merge(spark.createDataFrame([("B", 3)], schema), prune=False)
    assert sorted(tuple(r) for r in kept.read().collect()) == [("A", 1), ("B", 3)]
    empty = KeyedStore(spark, f"{root}/e", ["province"], store.schema)
    empty.merge(spark.createDataFrame([("A", 1)], schema))
    empty.merge(spark.createDataFrame([], schema))
    assert empty.read().count() == 0
    # A version that is committed is not written again.
    assert store.write(spark.createDataFrame([("Z", 9)], schema), 1) is False


def test_empty_input(spark):
    events = _events(spark, [])
    assert [tuple(r) for r in reports.business_overview(events).collect()] == [(0, 0, 0)]
    assert reports.top_province_success(events).count() == 0
    assert events.where(F.lit(True)).count() == 0


def test_a_record_copied_a_third_of_the_time_collapses_in_each_task(spark):
    from topupflow.operators.normalize import unenriched_events
    from topupflow.sources.kafka import KAFKA_ENVELOPE_SCHEMA, as_source_rows
    # Made-up records: 200 distinct ones, and one more landed 100 times over,
    # so its copies are a third of all rows.
    distinct_rows = [(None, _record(chargefee=str(i)).encode(), "t", 0, i, T0, 0)
                     for i in range(200)]
    hot_copies = [(None, _record(chargefee="7").encode(), "t", 9, 0, T0, 0)] * 100
    records = as_source_rows(spark.createDataFrame(distinct_rows + hot_copies,
                                                   KAFKA_ENVELOPE_SCHEMA).repartition(8))
    events = unenriched_events(records)
    assert events.count() == 201
    assert events.where(F.col("partition") == 9).count() == 1
    plan = events._jdf.queryExecution().executedPlan().toString()
    # A hash aggregate with a map-side step: copies collapse within each task
    # before the shuffle, so the hot record sends one row per task.
    assert "SortAggregate" not in plan and plan.count("HashAggregate") >= 2


def test_reports_plan_without_python_or_sort_aggregates(spark, sf001):
    from topupflow.plans import reports as report_jobs
    plan = report_jobs.top_province_success(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_unmatched_orders_with_a_hot_order_id(spark):
    from topupflow.operators import windows
    from topupflow.operators.normalize import WINDOW_COLUMNS
    # Made-up records: a third of the orders share one order id (empty), some
    # orders are settled by a recharge with their id, one recharge comes late.
    payloads = []
    for i in range(30):
        order_id = "" if i % 3 == 0 else f"9{i:05d}"
        payloads.append(_record(orderId=order_id))
        if i % 3 == 1:
            payloads.append(_record(serviceName="sendRechargeReq", retMsg="成功", orderId=order_id))
    records = envelope(spark, [(T0, p) for p in payloads])
    late = envelope(spark, [(T0 + dt.timedelta(hours=2),
                             _record(serviceName="sendRechargeReq", retMsg="成功",
                                     orderId="900002"))]).withColumn("offset", F.lit(10_000))
    events = normalize_events(records.unionByName(late), dimension(spark, ["100 A"]),
                              columns=("order_id",) + WINDOW_COLUMNS)
    as_of = windows.to_micros(T0) + 6_000_000
    got = [tuple(r) for r in windows.unmatched_orders(events, as_of).collect()]
    assert got == [("A", 30, 20)]


def test_invalid_utf8_inside_a_value_becomes_replacement_characters(spark):
    # Made-up payload: a message written in a legacy two-byte encoding.
    message = "成功".encode("gbk")
    payload = b'{"serviceName":"sendRechargeReq","retMsg":"' + message + b'"}'
    got = parse_logs(envelope(spark, [(T0, payload)])).first()
    assert not got["bad_json"]
    assert got["retMsg"] == message.decode("utf-8", "replace")


def test_each_report_parses_the_json_once(spark, sf001):
    from topupflow.plans import reports as report_jobs
    from topupflow.plans import windows as window_jobs
    for job in (report_jobs.top_province_success, report_jobs.hourly_recharge_profile,
                window_jobs.failed_by_province, window_jobs.province_panes):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, job.__name__


def test_empty_input_sets_no_overview_key(spark):
    from topupflow.sinks.serving import overview_updates
    events = _events(spark, [])
    assert overview_updates(reports.business_overview(events)).count() == 0


def test_a_trailing_newline_spoils_fees_and_times(spark):
    from topupflow.functions.expressions import FEE_PATTERN, TIME_PATTERN
    row = spark.createDataFrame([("100", "100\n", "2" * 17, "2" * 17 + "\n")], "a string, b string, c string, d string")
    assert tuple(row.selectExpr(f"a rlike r'{FEE_PATTERN}'", f"b rlike r'{FEE_PATTERN}'", f"c rlike r'{TIME_PATTERN}'",
                                f"d rlike r'{TIME_PATTERN}'").first()) == (True, False, True, False)
