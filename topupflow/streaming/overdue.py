"""Paid orders whose top-up has not arrived in time, watched as a stream.

Spark's streaming state holds, for each order id and stretch of time, the orders
and the times of recharges that can serve them. Whenever a group changes, its
orders that are still open are written again as a whole. A recharge that is read
late therefore withdraws an alert, and the order of reading does not matter.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topupflow.functions.expressions import is_order, is_recharge
from topupflow.functions.fields import LAST_HOUR_SECONDS
from topupflow.operators.joins import enrich_province
from topupflow.operators.normalize import WINDOW_COLUMNS, unenriched_events
from topupflow.sinks.store import KeyedStore
from topupflow.streaming.totals import start_query

ORDER = T.StructType([T.StructField("topic", T.StringType()),
                      T.StructField("partition", T.IntegerType()),
                      T.StructField("offset", T.LongType()),
                      T.StructField("order_id", T.StringType()),
                      T.StructField("arrival_ts", T.TimestampType()),
                      T.StructField("province", T.StringType()),
                      T.StructField("fee_fen", T.LongType())])
GROUP = ("order_id", "stretch", "record")
CHANGES_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()),
                               T.StructField("stretch", T.LongType()),
                               T.StructField("record", T.StringType()),
                               T.StructField("open_orders", T.ArrayType(ORDER)),
                               T.StructField("batch_id", T.LongType())])


class OverdueOrders:
    """Orders without a recharge of the same order id within ``wait_seconds`` of them.

    A recharge serves all orders of its id that arrived at most the wait before or
    after it. An empty order id matches nothing. State is kept for good, as a
    recharge can be read at any later time.
    """

    def __init__(self, spark: SparkSession, dimension: DataFrame, checkpoint: str,
                 wait_seconds: int = LAST_HOUR_SECONDS):
        self.dimension = dimension
        self.checkpoint = checkpoint.rstrip("/")
        self.wait_micros = wait_seconds * 1_000_000
        self.changes = KeyedStore(spark, f"{self.checkpoint}/changes", [*GROUP, "batch_id"], CHANGES_SCHEMA)
        self.alerts = KeyedStore(spark, f"{self.checkpoint}/alerts", ["topic", "partition", "offset"], ORDER)

    def order_groups(self, records: DataFrame) -> DataFrame:
        """Orders and recharge times per order id and stretch of time as long as the wait.

        A recharge also counts in the stretches before and after its own, where
        the orders that it can serve may lie; so a group stays small even if many
        records share an id. Orders without an id are groups of their own.
        Copies of a record fall together in the sets.
        """
        events = enrich_province(unenriched_events(records, columns=("order_id", *WINDOW_COLUMNS), dedupe=False),
                                 self.dimension).withColumn("order_id", F.coalesce("order_id", F.lit("")))
        no_id = F.col("order_id") == ""
        stretch = F.floor(F.unix_micros("arrival_ts") / self.wait_micros)
        return (events.where(is_order() | is_recharge() & ~no_id)
                .withColumn("stretch", F.explode(F.when(is_order(), F.array(stretch))
                                                 .otherwise(F.array(stretch - 1, stretch, stretch + 1))))
                .withColumn("record", F.when(no_id, F.concat_ws("/", "topic", "partition", "offset")).otherwise(""))
                .groupBy(*GROUP)
                .agg(F.collect_set(F.when(is_order(), F.struct(*ORDER.names))).alias("orders"),
                     F.collect_set(F.when(is_recharge(), F.unix_micros("arrival_ts"))).alias("recharges")))

    def process_batch(self, groups: DataFrame, batch_id: int) -> None:
        """Write the open orders of each group that this micro-batch changed."""
        def served(order):
            return F.exists("recharges", lambda at: F.abs(at - F.unix_micros(order["arrival_ts"])) <= self.wait_micros)

        changed = groups.where(F.size("orders") > 0).select(
            *GROUP, F.filter("orders", lambda order: ~served(order)).alias("open_orders"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        if not self.changes.write(changed, batch_id + 1, single_file=False):
            # Written before a crash; Spark still wants the batch read, to commit its own state.
            groups.write.format("noop").mode("overwrite").save()

    def start(self, records: DataFrame, trigger_seconds: int | None = 60, available_now: bool = False) -> StreamingQuery:
        """Start watching envelope rows; state and offsets share the checkpoint."""
        writer = (self.order_groups(records).writeStream.outputMode("update").foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.checkpoint}/source"))
        return start_query(writer, trigger_seconds, available_now)

    def overdue(self, as_of: int | None = None) -> DataFrame:
        """Orders overdue at ``as_of`` (epoch micros, by default now), each once."""
        as_of = int(time.time() * 1_000_000) if as_of is None else as_of
        latest = self.changes.read_all().groupBy(*GROUP).agg(F.max_by("open_orders", "batch_id").alias("open_orders"))
        return (latest.select(F.inline("open_orders"))
                .where(F.col("arrival_ts") < F.timestamp_micros(F.lit(as_of - self.wait_micros))))

    def write_alerts(self, as_of: int | None = None) -> DataFrame:
        """Replace the alert table by the orders overdue at ``as_of``, and return it."""
        version = self.alerts.next_version()
        self.alerts.write(self.overdue(as_of), version, single_file=False)
        return self.alerts.read(version)
