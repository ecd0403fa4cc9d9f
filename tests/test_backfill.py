"""Trailing windows at every tick of a log that spans several days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topupflow.functions.fields import LAST_HOUR_SECONDS
from topupflow.operators import windows


def test_every_tick_matches_single_ticks_around_midnights(spark):
    midnight = dt.datetime(2026, 3, 2)
    # Seconds from the first midnight: two nights, with panes on both sides of each.
    at = [-40_000, -3_600, -3_594, -1_200, -6, 0, 6, 1_800, 40_000, 82_806, 84_000, 86_394, 86_400, 86_406, 90_000]
    rows = [(midnight + dt.timedelta(seconds=s), province, 1 + i % 3, 1 + i % 2, 100 * i)
            for i, s in enumerate(at) for province in ("A", "B")[: 1 + i % 2]]
    panes = spark.createDataFrame(
        rows, "pane_start timestamp, province string, order_count long, recharge_count long, recharge_amount_fen long"
    ).cache()
    first, last = windows.time_span_ticks(panes, "pane_start")
    found = windows.every_tick(panes, first, last, LAST_HOUR_SECONDS, F.lit(True)).collect()
    by_tick = {(r["as_of"], r["province"]): tuple(r)[2:] for r in found}
    assert len(by_tick) == len(found)
    for seconds in (-36_396, -6, 0, 6, 12, 2_400, 3_594, 3_600, 3_606, 86_394, 86_400, 86_406, 87_600, 90_000):
        tick = midnight + dt.timedelta(seconds=seconds)
        expected = {}
        for start, province, *measures in rows:
            if tick - dt.timedelta(seconds=LAST_HOUR_SECONDS) <= start < tick:
                so_far = expected.get(province, (0, 0, 0))
                expected[province] = tuple(a + b for a, b in zip(so_far, measures, strict=True))
        got = {p: m for (t, p), m in by_tick.items() if t == tick and any(m)}
        assert got == expected, tick
