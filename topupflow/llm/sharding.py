"""Shards of near-equal size by sampled splitters.

Training workers read one shard each, so shards should hold equally many bytes.
Records are ordered by a key made of the text's checksum, which keeps equal
texts side by side, and of the document id. A sample of keys, drawn in
proportion to record size, gives the splitters that cut this order into many
ranges of about equal size. Where many short texts make a range overfull in
records, it is subdivided by more keys, so that each is small enough for one
task. Exact sizes of the ranges then say where each shard begins; a range that a
shard's border falls into is divided there, record by record.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.llm.tables import read_table, staged

SAMPLES_PER_RANGE = 40


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def record_key() -> Column:
    """The 63-bit ordering key: the text's checksum, then a hash of the document id."""
    return F.shiftleft(F.crc32(text_bytes()), 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(2**31 - 1)))


def record_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, size in bytes plus one, ordering key and checksum."""
    return documents.select("doc_id", (F.octet_length(text_bytes()) + 1).cast("long").alias("size"),
                            record_key().alias("key")).withColumn("text_crc32", F.shiftright("key", 31))


def sample_splitters(records: DataFrame, n_ranges: int, total_bytes: int) -> np.ndarray:
    """Keys that cut the records into ranges of about equal bytes.

    Each record is drawn with a chance in proportion to its size, by a hash, so
    that a rerun of a lost task draws the same ones. About forty keys per range
    reach the driver, a few bytes each.
    """
    keys = _sample_keys(records, F.col("size") * (n_ranges * SAMPLES_PER_RANGE / max(1, total_bytes)))
    places = (np.arange(1, n_ranges) * len(keys)) // n_ranges
    return np.unique(keys[places]) if len(keys) else keys


def _sample_keys(records: DataFrame, chance: Column) -> np.ndarray:
    drawn = F.pmod(F.xxhash64("key", F.lit("splitter")), F.lit(2**30)) / float(2**30)
    return np.sort(records.where(drawn < chance).select("key").toPandas()["key"].to_numpy(np.int64))


def with_range(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """The records with the number of the ``range`` between splitters that holds their key."""
    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right").astype(np.int32))

    return records.withColumn("range", range_of("key"))


def subdivide_ranges(records: DataFrame, splitters: np.ndarray, records_per_range: int) -> np.ndarray:
    """The splitters, and more of them where a range holds over twice ``records_per_range``.

    Records of such ranges are drawn evenly, whatever their size. Only copies of
    one row, with equal id and text, cannot be parted.
    """
    while True:
        ranged = with_range(records, splitters)
        overfull = ranged.groupBy("range").count().where(F.col("count") > 2 * records_per_range).select("range")
        keys = _sample_keys(ranged.join(F.broadcast(overfull), "range"), F.lit(SAMPLES_PER_RANGE / records_per_range))
        more = np.union1d(splitters, keys[SAMPLES_PER_RANGE // 2::SAMPLES_PER_RANGE])
        if len(more) == len(splitters):
            return splitters
        splitters = more


def place_records(documents: DataFrame, n_shards: int, records_per_range: int) -> DataFrame:
    """Each record's shard, and its place in the order of all records."""
    records = staged(record_sizes(documents), "record-sizes")
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = sample_splitters(records, max(n_shards, math.ceil(rows / records_per_range)), total)
    ranged = with_range(records, subdivide_ranges(records, splitters, records_per_range))
    # One row per range, so this window is small whatever the corpus.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("bytes_before") + F.coalesce(F.sum("size").over(running), F.lit(0))
    return staged(
        ranged.join(ranges, "range").select(
            "doc_id", "size", "text_crc32", "key",
            F.least(F.lit(n_shards - 1), F.floor(position * n_shards / F.lit(max(1, total)))).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place")), "placed-records")


def shard_documents(documents: DataFrame, n_shards: int = 8, records_per_range: int = 20_000) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near-equal bytes.

    Returns doc_id, size, text_crc32, law, shard, slot (the place in the shard,
    from 0 without gaps) and grown_shard, which is null as sizes, not keys
    alone, decide. Null texts have size 1. Repeated rows are placed one by one.
    """
    placed = place_records(documents, n_shards, records_per_range)
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first_place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def with_shard(documents: DataFrame, n_shards: int = 8, records_per_range: int = 20_000) -> DataFrame:
    """The documents with all their columns and their ``shard``.

    The text is not moved: a record's key is compared with the first key of each
    shard. Rows that repeat both id and text share a shard. A column that was
    already named ``shard`` is replaced.
    """
    placed = place_records(documents, n_shards, records_per_range)
    number, last = F.lit(0), 0
    # A shard can be empty where one text is larger than a shard's share.
    for shard, first_key in sorted(placed.groupBy("shard").agg(F.min("key")).collect()):
        number, last = number + F.when(record_key() >= first_key, shard - last).otherwise(0), shard
    return documents.withColumn("shard", number)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among eight of near-equal bytes, and its place there."""
    return shard_documents(read_table(spark, data_dir, "documents"))
