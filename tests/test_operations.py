"""Failures, order settlement, the ledger audit and the event table."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topupflow.operators.audit import consumption_audit
from topupflow.operators.copies import split_by_keys
from topupflow.operators.orders import reconcile_orders
from topupflow.plans import operations
from topupflow.plans.data import EVENTS_CTES_SQL
from topupflow.session import new_work_dir
from topupflow.sinks.events import EventTable
from tests.compare import diff, normalize, oracle_rows
from tests.test_brute_force import event_rows
from tests.test_golden import dimension, envelope

T0 = dt.datetime(2024, 2, 1, 15, 59, tzinfo=dt.timezone.utc)
CASES = {
    "order_reconciliation": (operations.order_reconciliation, operations.ORDER_RECONCILIATION_SQL),
    "consumption_audit": (operations.consumption_audit, operations.CONSUMPTION_AUDIT_SQL),
    "event_table_load": (operations.event_table_load, operations.EVENT_TABLE_LOAD_SQL),
    "failure_hotspots": (operations.failure_hotspots, operations.FAILURE_HOTSPOTS_SQL),
    "gateway_outages": (operations.gateway_outages, operations.GATEWAY_OUTAGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    columns, expected = oracle_rows(data_dir, sql)
    result = job(spark, data_dir)
    assert result.columns == columns
    actual = normalize(result.collect())
    assert actual == expected, diff(expected, actual)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failure_reasons(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts, amounts, tried = Counter(), Counter(), Counter()
    for e in event_rows(data_dir):
        if e["reject_reason"] is None and e["service_name"] in ("payNotifyReq", "sendRechargeReq"):
            pays = e["service_name"] == "payNotifyReq"
            reason = e["result_code"] if pays else e["result_msg"]
            key = (e["service_name"], e["gateway_id"])
            tried[key] += 1
            if reason != ("0000" if pays else "成功"):
                counts[(*key, reason)] += 1
                amounts[(*key, reason)] += e["fee_fen"]
    expected = [(*k, n, amounts[k], n / tried[k[:2]]) for k, n in counts.items()]
    assert normalize(operations.failure_reasons(spark, data_dir).collect()) == normalize(expected)


def _record(**fields):
    # Made-up log records for the test.
    return json.dumps({"provinceCode": "100"} | fields, ensure_ascii=False)


def _order(**fields):
    return _record(serviceName="payNotifyReq", bussinessRst="0000", **fields)


def _recharge(**fields):
    return _record(serviceName="sendRechargeReq", retMsg="成功", **fields)


def test_orders_are_settled_one_by_one(spark):
    payloads = [_order(orderId="a", chargefee="5"), _order(orderId="a", chargefee="5"), _recharge(orderId="a", chargefee="5"),
                _order(orderId="b", chargefee="5"), _recharge(orderId="b", chargefee="4"), _order(orderId="c"),
                _recharge(orderId="d"), _order(), _recharge(orderId=""), _recharge(orderId="A", chargefee="x")]
    records = envelope(spark, [(T0, p) for p in payloads])
    got = {r["order_id"]: (r["order_count"], r["recharge_count"], r["repeat_count"], r["status"])
           for r in reconcile_orders(records.union(records)).collect()}
    assert got == {"a": (1, 1, 1, "settled"), "b": (1, 1, 0, "amount_differs"), "c": (1, 0, 0, "unrecharged"),
                   "d": (0, 1, 0, "unpaid"), "": (1, 1, 0, "no_order_id")}


@pytest.mark.parametrize("stretch", [3, 1000])
def test_audit_with_nested_and_repeated_ranges(spark, stretch):
    ranges = [("t", 0, 0, 10), ("t", 0, 2, 5), ("t", 0, 2, 5), ("t", 0, 12, 14), ("t", 0, 30, 30), ("t", 0, None, 22),
              ("t", 1, 5, 9), ("u", 0, 9, 3), (None, 0, 0, 99), ("t", None, 0, 99), ("t", 0, 0, None)]
    offsets = [("t", 0, o) for o in (*range(0, 16), 21, 29, 30, 40)] + [("v", 0, 1)] * 2
    records = spark.createDataFrame(offsets, "topic string, partition int, offset long")
    ledger = spark.createDataFrame(ranges, "topic string, partition int, rang_lo long, rang_hi long")
    cover = {o: sum(lo is not None and lo <= o < hi for t, p, lo, hi in ranges if (t, p) == ("t", 0) and hi)
             for t, _, o in offsets if t == "t"}
    counts = (sum(c == 1 for c in cover.values()), sum(c > 1 for c in cover.values()),
              sum(c == 0 and o < 30 for o, c in cover.items()), sum(c == 0 and o >= 30 for o, c in cover.items()))
    assert set(map(tuple, consumption_audit(records, ledger, stretch).collect())) == {
        ("t", 0, 30, *counts), ("t", 1, 9, 0, 0, 0, 0), ("u", 0, 3, 0, 0, 0, 0), ("v", 0, None, 0, 0, 0, 1)}


def test_overlapping_and_repeated_loads_equal_one(spark):
    # Two local days, as midnight at +08:00 lies between the first records.
    payloads = [(T0 + dt.timedelta(minutes=i), _order(chargefee=str(i)) if i % 4 else "{broken") for i in range(40)]
    records, names = envelope(spark, payloads), dimension(spark, ["100 A"])
    part = lambda lo, hi: records.where(F.col("offset").between(lo, hi))
    root = new_work_dir(spark, "event-tables")
    once, often = EventTable(spark, f"{root}/once"), EventTable(spark, f"{root}/often")
    once.load(records, names)
    for run in (part(10, 30), part(0, 20), part(0, 20), part(25, 39).union(part(25, 39))):
        often.load(run, names)
    for read in (EventTable.events, EventTable.rejects, EventTable.hours):
        rows = normalize(read(often).collect())
        assert rows and rows == normalize(read(once).collect())
    assert often.events().count() == 30 and {str(r[0]) for r in often.hours().collect()} == {"2024-02-01", "2024-02-02"}


def test_only_rows_with_listed_keys_are_set_apart(spark):
    rows = spark.range(20_000).selectExpr("id as offset", "'x' as value")
    single, others = split_by_keys(rows, spark.range(0, 20_000, 1000).selectExpr("id as offset"), ["offset"])
    assert {r["offset"] for r in others.collect()} == set(range(0, 20_000, 1000)) and single.count() == 19_980


def test_numbers_keep_their_text(spark):
    from topupflow.operators.parse import parse_logs
    values = ["12.50", "1e3", "-0", "7", "1.0E+5", '" : 1.50"']
    texts = ['{"orderId": %s , "retMsg":"a\\":2.50", "sysId":%s}' % (v, v) for v in values]
    texts += ['{"orderId":1.}', '{"orderId":01.5}', '{"retMsg":"' + "\\\\n" * 20_000 + '","orderId":1.50}']
    got = [(r["orderId"], r["sysId"]) for r in parse_logs(envelope(spark, [(T0, t) for t in texts])).orderBy("offset").collect()]
    assert got == [(v.strip('"'),) * 2 for v in values] + [(None, None), (None, None), ("1.50", None)]


WAITS_SQL = EVENTS_CTES_SQL + """
SELECT o.province, (min(epoch_us(r.arrival_ts)) - epoch_us(o.arrival_ts)) // 1000 AS wait_ms
FROM classified o LEFT JOIN classified r
  ON r.is_recharge AND r.order_id = o.order_id AND o.order_id <> '' AND r.arrival_ts >= o.arrival_ts
WHERE o.is_order GROUP BY o.topic, o."partition", o."offset", o.province, o.arrival_ts
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_waiting_times(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    waits = {}
    for province, wait in oracle_rows(data_dir, WAITS_SQL)[1]:
        waits.setdefault(province, []).append(wait)
    rows = {r["province"]: r for r in operations.topup_waiting_times(spark, data_dir).collect()}
    assert rows.keys() == waits.keys()
    for province, all_waits in waits.items():
        row, served = rows[province], [w for w in all_waits if w is not None]
        assert (row["order_count"], row["served_count"], row["max_wait_ms"]) == (
            len(all_waits), len(served), max(served, default=None))
        for q in (50, 90, 99):
            wait = row[f"p{q}_wait_ms"]
            assert (wait is None) == (not served)
            assert not served or wait in served and sum(w <= wait for w in served) >= (q - 1) / 100 * len(served) and \
                sum(w >= wait for w in served) >= (99 - q) / 100 * len(served)


def test_shared_logs_hide_phones_and_addresses(spark):
    from topupflow.operators.parse import parse_logs
    from topupflow.operators.privacy import with_tokens
    # Made-up phone numbers and addresses.
    phone, longer = "13800000001", "138000000011"
    fields = [dict(phoneno=phone, payPhoneNo="", clientIp="10.0.0.1", retMsg=f"to {phone}, not {longer}"),
              dict(phoneno="x", payPhoneNo=phone, clientIp=phone, retMsg="成功"), dict(retMsg="")]
    parsed = parse_logs(envelope(spark, [(T0, json.dumps(f)) for f in fields]))
    first, second, third = with_tokens(parsed, "made-up secret").orderBy("offset").collect()
    assert first["phoneno"] == second["payPhoneNo"] != phone and second["clientIp"] != first["phoneno"]
    assert first["payPhoneNo"] not in ("", None) and third["phoneno"] is None and third["clientIp"] is None
    assert first["retMsg"] == f"to {first['phoneno']}, not {longer}"
    assert second["retMsg"] == "成功" and third["retMsg"] == "" and first["topic"] == "t"
    assert with_tokens(parsed, "another").orderBy("offset").first()["phoneno"] != first["phoneno"]
