"""The five serving stores: their schemas, snapshot rows and report rows.

Four keyed tables hold the failures by province, the top provinces, the
hourly profile and the last-minute view; a key-value store holds the three
overview figures. Column names are the stores' own: in the hourly and
last-minute tables ``total_pay`` is the amount and ``total_fee`` the count,
and in the top-provinces table ``total_pay`` is the order count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.functions.fields import (
    OVERVIEW_ORDER_AMOUNT_KEY, OVERVIEW_ORDER_COUNT_KEY, OVERVIEW_RECHARGE_COUNT_KEY,
)
from topupflow.session import run_concurrently
from topupflow.sinks.store import KeyedStore

FAILED_SCHEMA = T.StructType([T.StructField("province", T.StringType()),
                              T.StructField("payfailed", T.LongType())])
TOP_SCHEMA = T.StructType([T.StructField("province", T.StringType()),
                           T.StructField("total_pay", T.LongType()),
                           T.StructField("success_rate", T.StringType())])
HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.StringType()),
                              T.StructField("total_pay", T.LongType()),
                              T.StructField("total_fee", T.LongType())])
LAST_MINUTE_SCHEMA = T.StructType([T.StructField("province", T.StringType()),
                                   T.StructField("total_pay", T.LongType()),
                                   T.StructField("total_fee", T.LongType())])
OVERVIEW_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                                T.StructField("value", T.StringType())])
REPORT_ROW_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                                  for n in ("report", "key", "metric", "value")])


def failed_rows(failed: DataFrame) -> DataFrame:
    """Store rows from ``failed_by_province``."""
    return failed.select("province", F.col("failed_count").cast("bigint").alias("payfailed"))


def top_rows(top: DataFrame) -> DataFrame:
    """Store rows from ``top_province_success``; the rate as one-decimal text."""
    return top.select("province", F.col("order_count").cast("bigint").alias("total_pay"),
                      F.format_string("%.1f", F.col("success_rate")).alias("success_rate"))


def hourly_rows(hourly: DataFrame) -> DataFrame:
    """Store rows from ``hourly_recharge_profile``."""
    return hourly.select("hour", F.col("amount_fen").cast("bigint").alias("total_pay"),
                         F.col("recharge_count").cast("bigint").alias("total_fee"))


def last_minute_rows(last_minute: DataFrame) -> DataFrame:
    """Store rows from ``recharges_last_minute``."""
    return last_minute.select("province", F.col("amount_fen").cast("bigint").alias("total_pay"),
                              F.col("recharge_count").cast("bigint").alias("total_fee"))


def overview_updates(overview: DataFrame) -> DataFrame:
    """Key-value rows the overview sets: order figures once there is an order,
    the recharge count once there is a recharge. Values are decimal text."""
    def entry(key, value, condition):
        return F.when(condition, F.struct(F.lit(key).alias("key"),
                                          value.cast("string").alias("value")))
    has_orders = F.col("order_count") > 0
    entries = F.array(
        entry(OVERVIEW_ORDER_COUNT_KEY, F.col("order_count"), has_orders),
        entry(OVERVIEW_ORDER_AMOUNT_KEY, F.col("order_amount_fen"), has_orders),
        entry(OVERVIEW_RECHARGE_COUNT_KEY, F.col("recharge_count"), F.col("recharge_count") > 0))
    return (overview.select(F.explode(entries).alias("e"))
            .where(F.col("e").isNotNull()).select("e.key", "e.value"))


@dataclass
class ServingStores:
    """The five stores of one deployment, each in its own folder under ``root``."""

    overview: KeyedStore
    failed: KeyedStore
    top: KeyedStore
    hourly: KeyedStore
    last_minute: KeyedStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "ServingStores":
        root = root.rstrip("/")
        return cls(
            overview=KeyedStore(spark, f"{root}/overview_kv", ["key"], OVERVIEW_SCHEMA),
            failed=KeyedStore(spark, f"{root}/pay_failed_province_hourly", ["province"],
                              FAILED_SCHEMA),
            top=KeyedStore(spark, f"{root}/order_top10_province", ["province"], TOP_SCHEMA),
            hourly=KeyedStore(spark, f"{root}/pay_profile_hourly", ["hour"], HOURLY_SCHEMA),
            last_minute=KeyedStore(spark, f"{root}/pay_now_province_hourly", ["province"],
                                   LAST_MINUTE_SCHEMA))

    def seed(self, overview: DataFrame, failed: DataFrame, top: DataFrame,
             hourly: DataFrame, last_minute: DataFrame) -> None:
        """Load the stores' existing contents as version 0."""
        pairs = ((self.overview, overview), (self.failed, failed), (self.top, top),
                 (self.hourly, hourly), (self.last_minute, last_minute))
        run_concurrently([lambda s=store, r=rows: s.seed(r) for store, rows in pairs])

    def publish(self, version: int, overview: DataFrame | None = None,
                failed: DataFrame | None = None, top: DataFrame | None = None,
                hourly: DataFrame | None = None, last_minute: DataFrame | None = None,
                prune: bool = True) -> None:
        """Write the given report snapshots as ``version`` of their stores.

        The keyed stores take full snapshots (pruned unless ``prune`` is
        off); the overview sets only the keys its figures allow and keeps
        every other key.
        """
        run_concurrently(self.publish_steps(version, overview, failed, top, hourly, last_minute,
                                            prune))

    def publish_steps(self, version: int, overview: DataFrame | None = None,
                      failed: DataFrame | None = None, top: DataFrame | None = None,
                      hourly: DataFrame | None = None, last_minute: DataFrame | None = None,
                      prune: bool = True) -> list:
        """The writes of ``publish`` as separate steps, to run with other work."""
        steps = []
        if overview is not None:
            steps.append(lambda: self.overview.merge(overview_updates(overview), version,
                                                     prune=False))
        for store, report, to_rows in ((self.failed, failed, failed_rows),
                                       (self.top, top, top_rows),
                                       (self.hourly, hourly, hourly_rows),
                                       (self.last_minute, last_minute, last_minute_rows)):
            if report is not None:
                steps.append(lambda s=store, r=report, f=to_rows: s.merge(f(r), version,
                                                                          prune=prune))
        return steps


def report_rows(overview_set: DataFrame | None = None, failed: DataFrame | None = None,
                top: DataFrame | None = None, hourly: DataFrame | None = None,
                last_minute: DataFrame | None = None) -> DataFrame:
    """The reports as (report, key, metric, value) text rows, from store rows.

    ``overview_set`` holds the overview keys that were set, the others are
    store rows of the keyed stores.
    """
    parts = []
    if overview_set is not None:
        parts.append(overview_set.select(F.lit("overview").alias("report"), "key",
                                         F.lit("value").alias("metric"), "value"))
    if failed is not None:
        parts.append(failed.select(F.lit("failed").alias("report"), F.col("province").alias("key"),
                                   F.lit("payfailed").alias("metric"),
                                   F.col("payfailed").cast("string").alias("value")))
    for name, rows, key in (("top", top, "province"), ("hourly", hourly, "hour"),
                            ("last_minute", last_minute, "province")):
        if rows is None:
            continue
        second = "success_rate" if name == "top" else "total_fee"
        pairs = F.array(
            F.struct(F.lit("total_pay").alias("metric"),
                     F.col("total_pay").cast("string").alias("value")),
            F.struct(F.lit(second).alias("metric"), F.col(second).cast("string").alias("value")))
        parts.append(rows.select(F.lit(name).alias("report"), F.col(key).alias("key"),
                                 F.explode(pairs).alias("p"))
                     .select("report", "key", "p.metric", "p.value"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
