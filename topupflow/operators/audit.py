"""Checking the offset ledger against the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions.fields import RECORD_KEY_COLUMNS

# Offsets are swept in stretches of this many, so that a large partition is many tasks' work.
STRETCH = 1 << 16


def consumption_audit(records: DataFrame, ledger: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per partition, how many records were consumed once, repeatedly, never, or are still to come.

    A sweep in offset order: a ledger range adds one to the cover where it begins
    and takes it away where it ends, and a record's cover is the sum up to it.
    Each stretch of offsets is swept by itself, starting from the sum of all
    earlier ones, so records are never joined with ranges.
    """
    partition = ["topic", "partition"]
    valid = ledger.where("topic is not null and `partition` is not null and rang_hi is not null")
    ends = F.when(F.col("rang_lo") < F.col("rang_hi"), F.array(
        F.struct(F.col("rang_lo").alias("offset"), F.lit(1).alias("change"), F.lit(None).cast("long").alias("end")),
        F.struct(F.col("rang_hi").alias("offset"), F.lit(-1).alias("change"), F.col("rang_hi").alias("end")))
    ).otherwise(F.array(F.struct(F.col("rang_hi").alias("offset"), F.lit(0).alias("change"), F.col("rang_hi").alias("end"))))
    steps = (valid.select(*partition, F.inline(ends))
             .groupBy(*RECORD_KEY_COLUMNS).agg(F.sum("change").alias("change"), F.max("end").alias("end")))
    landed = records.select(*RECORD_KEY_COLUMNS).distinct()
    line = (steps.withColumn("is_record", F.lit(False))
            .unionByName(landed.withColumn("is_record", F.lit(True)), allowMissingColumns=True)
            .withColumn("stretch", F.floor(F.col("offset") / stretch)))

    whole = Window.partitionBy(*partition)
    earlier = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (line.groupBy(*partition, "stretch").agg(F.sum("change").alias("change"), F.max("end").alias("end"))
                 .select(*partition, "stretch", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"),
                         F.max("end").over(whole).alias("next_offset")))
    so_far = (Window.partitionBy(*partition, "stretch").orderBy("offset", "is_record")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = line.join(stretches, [*partition, "stretch"]).withColumn(
        "cover", F.col("before") + F.coalesce(F.sum("change").over(so_far), F.lit(0)))

    record, cover = F.col("is_record"), F.col("cover")
    passed = F.coalesce(F.col("offset") < F.col("next_offset"), F.lit(False))
    return (swept.groupBy(*partition)
            .agg(F.max("next_offset").alias("next_offset"),
                 F.count_if(record & (cover == 1)).alias("once_count"),
                 F.count_if(record & (cover > 1)).alias("repeated_count"),
                 F.count_if(record & (cover == 0) & passed).alias("missed_count"),
                 F.count_if(record & (cover == 0) & ~passed).alias("pending_count")))
