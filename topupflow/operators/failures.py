"""Why payments and top-ups fail, and when a gateway does nothing else."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions.expressions import is_order, is_recharge
from topupflow.functions.fields import EVENT_FIELDS, ORDER_SERVICE, RECHARGE_SERVICE
from topupflow.operators.normalize import event_fields
from topupflow.operators.parse import KAFKA_IDENTITY, parse_payloads
from topupflow.sources.kafka import distinct_records


# Where failures can pile up.
PLACES = ("channelCode", "gateway_id", "provinceCode", "serverIp", "srcChannel", "sysId")


def attempts(records: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """Usable payment notices and recharge requests, with the ``reason`` of failed ones.

    ``places`` names further log fields to keep in the array ``at``, '' where absent.
    The reason is the result code of a payment and the message of a recharge, as
    written; it is null for successes.
    """
    parsed = parse_payloads(records, tuple(dict.fromkeys((*EVENT_FIELDS, *places))), KAFKA_IDENTITY)
    kept = [F.array(*(F.coalesce(F.col(p), F.lit("")) for p in places)).alias("at")] if places else []
    events = parsed.select(*event_fields(KAFKA_IDENTITY), *kept)
    reason = F.when(F.col("service_name") == ORDER_SERVICE, F.col("result_code")).otherwise(F.col("result_msg"))
    return distinct_records(
        events.where(F.col("reject_reason").isNull() & F.col("service_name").isin(ORDER_SERVICE, RECHARGE_SERVICE))
        .select(*KAFKA_IDENTITY, "service_name", "gateway_id", "fee_fen",
                F.when(~(is_order() | is_recharge()), reason).alias("reason"), *(["at"] if places else [])))


def failure_reasons(tried: DataFrame) -> DataFrame:
    """Failures, their amount and their share of all attempts, by service, gateway and reason.

    One pass counts by reason, successes among them; the totals per service and
    gateway are sums of those counts.
    """
    by = ["service_name", "gateway_id"]
    reasons = (tried.groupBy(*by, "reason")
               .agg(F.count(F.lit(1)).alias("failed_count"), F.sum("fee_fen").alias("failed_amount_fen")))
    totals = reasons.groupBy(*by).agg(F.sum("failed_count").alias("attempt_count"))
    return (reasons.where(F.col("reason").isNotNull()).join(totals, by)
            .select(*by, "reason", "failed_count", "failed_amount_fen",
                    (F.col("failed_count") / F.col("attempt_count")).alias("failed_share")))


def gateway_outages(tried: DataFrame, min_failures: int = 3) -> DataFrame:
    """Spells in which a gateway only failed, at least ``min_failures`` times in a row.

    All failures between two successes have equally many successes before them, and
    that number names their spell. Successes are counted hour by hour, each hour
    starting from the sum of all earlier ones, so a busy gateway is many tasks' work.
    """
    order = ("arrival_ts", "topic", "partition", "offset")
    hourly = tried.select(*order, "gateway_id", "fee_fen", F.col("reason").isNotNull().alias("failed"),
                          F.date_trunc("hour", "arrival_ts").alias("hour"))
    earlier = Window.partitionBy("gateway_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (hourly.groupBy("gateway_id", "hour").agg(F.count_if(~F.col("failed")).alias("successes"))
             .select("gateway_id", "hour", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("gateway_id", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    spells = hourly.join(hours, ["gateway_id", "hour"]).withColumn(
        "spell", F.col("before") + F.coalesce(F.count_if(~F.col("failed")).over(so_far), F.lit(0)))
    failed = F.col("failed")
    return (spells.groupBy("gateway_id", "spell")
            .agg(F.min(F.when(failed, F.struct(*order))).alias("first"),
                 F.max(F.when(failed, F.col("arrival_ts"))).alias("last_failure_at"),
                 F.max(F.when(~failed, F.col("arrival_ts"))).alias("recovered_at"),
                 F.count_if(failed).alias("failed_count"),
                 F.sum(F.when(failed, F.col("fee_fen"))).alias("failed_amount_fen"))
            .where(F.col("failed_count") >= min_failures)
            .select("first.topic", "first.partition", "first.offset", "gateway_id",
                    F.col("first.arrival_ts").alias("started_at"), "last_failure_at", "recovered_at",
                    "failed_count", "failed_amount_fen"))


def failure_hotspots(tried: DataFrame, n: int = 10) -> DataFrame:
    """Per service, the ``n`` places or pairs of places with most failures beyond the usual.

    ``tried`` has the values of ``PLACES`` in ``at``. Attempts are counted by all
    places together first, so that only these counts are dealt out to the places
    and pairs. Each task keeps its own top ``n`` before they meet.
    """
    counts = (tried.groupBy("service_name", "at")
              .agg(F.count(F.lit(1)).alias("attempts"), F.count("reason").alias("failures")))
    names = [(i, None) for i in range(len(PLACES))] + list(combinations(range(len(PLACES)), 2))
    slices = F.array(*(F.struct(
        F.lit(PLACES[i]).alias("field_1"), F.get("at", F.lit(i)).alias("value_1"),
        F.lit("" if j is None else PLACES[j]).alias("field_2"),
        (F.lit("") if j is None else F.get("at", F.lit(j))).alias("value_2")) for i, j in names))
    key = ["field_1", "value_1", "field_2", "value_2"]
    found = (counts.select("service_name", "attempts", "failures", F.inline(slices))
             .groupBy("service_name", *key)
             .agg(F.sum("attempts").alias("attempt_count"), F.sum("failures").alias("failed_count")))
    usual = counts.groupBy("service_name").agg((F.sum("failures") / F.sum("attempts")).alias("share"))
    best = Window.partitionBy("service_name").orderBy(F.desc("excess_count"), *key)
    return (found.join(F.broadcast(usual), "service_name")  # one row for each of the two services
            .withColumn("excess_count", F.col("failed_count") - F.col("attempt_count") * F.col("share"))
            .where("excess_count > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
            .select("service_name", *key, "attempt_count", "failed_count", "excess_count"))
