"""Queries DuckDB cannot state exactly (raw message text, approximate
percentiles), against a plain-Python version.

The Python version decodes payloads with replacement of invalid UTF-8,
parses them with the standard JSON module (strict, last key wins) and
applies the defaults and checks record by record.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from topupflow.functions.fields import LOG_FIELDS
from topupflow.plans import records, reports
from tests.compare import normalize

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
PLUS8 = dt.timezone(dt.timedelta(hours=8))
TIME = re.compile(r"[0-9]{17}", re.ASCII)
FEE = re.compile(r" *[+-]?[0-9]+ *", re.ASCII)


def _reject_constant(name):
    raise ValueError(name)


def parse_payload(value: bytes | None):
    """Field values as text, or None when the payload is not one JSON object."""
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def as_text(v):
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return {k: as_text(v) for k, v in obj.items()}


def time_ms(text):
    if text is None:
        return 0
    if not TIME.fullmatch(text):
        return None
    try:
        t = dt.datetime(int(text[0:4]), int(text[4:6]), int(text[6:8]), int(text[8:10]),
                        int(text[10:12]), int(text[12:14]), tzinfo=PLUS8)
    except ValueError:
        return None
    return int((t - EPOCH).total_seconds()) * 1000 + int(text[14:17])


def fee_value(text):
    if text is None:
        return 0
    if not FEE.fullmatch(text):
        return None
    v = int(text.strip())
    return v if -2**63 <= v < 2**63 else None


def dimension(data_dir):
    best = {}
    for row in pq.read_table(f"{data_dir}/province_lines.parquet").to_pylist():
        if row["value"] is None:
            continue
        tokens = row["value"].split(" ")
        if len(tokens) < 2:
            continue
        code, name = tokens[0], tokens[1]
        if code not in best or row["line_no"] > best[code][0]:
            best[code] = (row["line_no"], name)
    return {k: v[1] for k, v in best.items()}


def landed(data_dir):
    seen = {}
    for row in pq.read_table(f"{data_dir}/topup_log.parquet").to_pylist():
        key = (row["topic"], row["partition"], row["offset"])
        seen.setdefault(key, row)
    return list(seen.values())


def parsed_rows(data_dir):
    out = []
    for row in landed(data_dir):
        fields = parse_payload(row["value"])
        ts = row["timestamp"].astimezone(UTC).replace(tzinfo=None)
        values = [None] * len(LOG_FIELDS) if fields is None else [fields.get(f) for f in LOG_FIELDS]
        out.append((row["topic"], row["partition"], row["offset"], ts, fields is None, *values))
    return out


def event_rows(data_dir):
    names = dimension(data_dir)
    idx = {f: 5 + i for i, f in enumerate(LOG_FIELDS)}
    out = []
    for p in parsed_rows(data_dir):
        get = lambda f: p[idx[f]]
        start, end = time_ms(get("startReqTime")), time_ms(get("endReqTime"))
        fee = fee_value(get("chargefee"))
        if p[4]:
            reason = "bad_json"
        elif fee is None:
            reason = "bad_fee"
        elif (get("startReqTime") is not None and start is None) or \
                (get("endReqTime") is not None and end is None):
            reason = "bad_time"
        else:
            reason = None
        code = get("provinceCode") or ""
        if get("provinceCode") is None:
            code = ""
        start_text = get("startReqTime")
        out.append({
            "topic": p[0], "partition": p[1], "offset": p[2], "arrival_ts": p[3],
            "service_name": get("serviceName") if get("serviceName") is not None else "",
            "fee_fen": fee, "province_code": code, "province": names.get(code, "未知省份"),
            "gateway_id": get("gateway_id") if get("gateway_id") is not None else "",
            "duration_ms": None if start is None or end is None else end - start,
            "hour": "08" if start_text is None else start_text[8:10],
            "result_code": get("bussinessRst") if get("bussinessRst") is not None else "",
            "result_msg": get("retMsg") if get("retMsg") is not None else "",
            "reject_reason": reason,
        })
    return out


def _fixed(row):
    """Columns a rejected row does not fix are not compared."""
    if row["reject_reason"] is None:
        return row
    return {k: (v if k in ("topic", "partition", "offset", "arrival_ts", "reject_reason") else None)
            for k, v in row.items()}


def _is_order(e):
    return e["reject_reason"] is None and e["service_name"] == "payNotifyReq" and \
        e["result_code"] == "0000"


def _is_recharge(e):
    return e["reject_reason"] is None and e["service_name"] == "sendRechargeReq" and \
        e["result_msg"] == "成功"


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_parse_logs(spark, data_dir):
    got = normalize(records.parse_logs(spark, data_dir).collect())
    assert got == normalize(parsed_rows(data_dir))


def test_normalize_events(spark, data_dir):
    result = records.normalize_events(spark, data_dir)
    got = normalize(tuple(_fixed(r.asDict()).values()) for r in result.collect())
    expected = normalize(tuple(_fixed(e).values()) for e in event_rows(data_dir))
    assert got == expected


@pytest.mark.parametrize("job,keep", [(reports.successful_orders, _is_order),
                                      (reports.business_events,
                                       lambda e: _is_order(e) or _is_recharge(e))])
def test_event_filters(spark, data_dir, job, keep):
    got = normalize(tuple(r) for r in job(spark, data_dir).collect())
    expected = normalize(tuple(e.values()) for e in event_rows(data_dir) if keep(e))
    assert got == expected


def test_distinct_result_messages(spark, data_dir):
    got = normalize(records.distinct_result_messages(spark, data_dir).collect())
    idx = 5 + LOG_FIELDS.index("retMsg")
    expected = normalize({(p[idx],) for p in parsed_rows(data_dir)})
    assert got == expected


def test_request_duration_profile(spark, data_dir):
    from topupflow.operators.reports import DURATION_ACCURACY, DURATION_PERCENTILES
    groups = {}
    for row in landed(data_dir):
        fields = parse_payload(row["value"])
        if fields is None or fields.get("startReqTime") is None or fields.get("endReqTime") is None:
            continue
        start, end = time_ms(fields["startReqTime"]), time_ms(fields["endReqTime"])
        if start is None or end is None or fee_value(fields.get("chargefee")) is None:
            continue
        key = (fields.get("serviceName") or "", fields.get("gateway_id") or "")
        groups.setdefault(key, []).append(end - start)
    got = {(r["service_name"], r["gateway_id"]): r
           for r in reports.request_duration_profile(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        n = len(values)
        assert row["request_count"] == n and row["max_ms"] == values[-1]
        for p, name in zip(DURATION_PERCENTILES, ("p50_ms", "p90_ms", "p99_ms")):
            v = row[name]
            assert v in values
            # Some position of v in the sorted values is within the sketch's
            # rank error of p * n.
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            slack = n / DURATION_ACCURACY + 1
            assert lo - slack <= p * n <= hi + 1 + slack
