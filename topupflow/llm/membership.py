"""A filter of fixed size that spares most rows a shuffle before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23


def _marked(table: DataFrame, listed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each row as the struct ``row``, and whether its ``columns`` may be among the listed.

    The listed values mark places in a bit array of fixed length, held as a
    table of at most 131,072 rows (2 MB) that is broadcast, however long the
    list. Every listed value finds its mark, and so does a share of the others
    that grows with the list.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    words = (listed.dropna(subset=[*columns]).select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("marks")))
    mark = F.expr("shiftrightunsigned(coalesce(marks, 0L), cast(place & 63 as int)) & 1 = 1")
    return (table.select(F.struct("*").alias("row"), place.alias("place"))
            .withColumn("word", F.shiftright("place", 6)).join(F.broadcast(words), "word", "left")
            .select("row", mark.alias("may_be_listed")))


def likely_listed(table: DataFrame, listed: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` may occur in ``listed``; a join must follow to be certain."""
    return _marked(table, listed, columns).where("may_be_listed").select("row.*")


def without_listed(table: DataFrame, listed: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` do not occur together in ``listed``; nulls stay.

    Only rows that may be listed are shuffled for the join that decides.
    """
    marked = _marked(table, listed, columns)
    return marked.where("not may_be_listed").select("row.*").union(
        marked.where("may_be_listed").select("row.*").join(listed.select(*columns), [*columns], "left_anti")
        .select(*table.columns))
