"""Removing copies of records without moving the records that have none.

Few records land twice, but a plain ``distinct`` shuffles all of them, payloads
included. Here the keys alone are shuffled first, to find the repeated ones.
Only rows that may have such a key are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions.fields import RECORD_KEY_COLUMNS

# Keys are marked in a bit array of fixed length, 64 bits a row, so at most about a
# million short rows are broadcast, whatever the number of keys.
MARK_BITS = 1 << 26


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``columns`` are surely not among ``keys``, and the rest.

    The rest holds every row with a listed key and, by chance, a few others,
    more of them the more keys there are. No row is shuffled.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(MARK_BITS))
    marks = (keys.select(place.alias("_place"))
             .groupBy(F.shiftright("_place", 6).alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_marks")))
    marked = (rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6))
              .join(F.broadcast(marks), "_word", "left"))
    may_be_listed = F.expr("shiftrightunsigned(coalesce(_marks, 0L), cast(_place & 63 as int)) & 1 = 1")
    return (marked.where(~may_be_listed).select(*rows.columns),
            marked.where(may_be_listed).select(*rows.columns))


def once_per_record(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), where rows with equal keys are equal.

    The payloads of records that landed once are not shuffled.
    """
    repeated = records.groupBy(*RECORD_KEY_COLUMNS).count().where("count > 1")
    single, others = split_by_keys(records, repeated, RECORD_KEY_COLUMNS)
    return single.unionByName(others.distinct())
