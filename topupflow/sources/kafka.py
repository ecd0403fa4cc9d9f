"""Kafka log records: the live topic, and topics landed as Parquet.

A record is identified by (topic, partition, offset). A landed topic may hold
the same record more than once (a landing batch written again); every
consumer here counts it once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.functions.fields import DEFAULT_TOPIC, RECORD_KEY_COLUMNS
from topupflow.operators.copies import once_per_record
from topupflow.sources.ledger import resume_offsets

# The record envelope Spark's Kafka source produces; declared, never inferred.
KAFKA_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record collapse.

    Rows that share (topic, partition, offset) are copies of one record, and
    every column here is a deterministic function of the record, so their
    projections are equal rows: a plain ``distinct`` removes the copies. It
    plans as a hash aggregate with a map-side step (no sort, unlike keeping
    the first row per key). Call it after projecting to the columns a job
    needs, so the shuffle moves narrow rows rather than whole payloads.
    """
    missing = [c for c in RECORD_KEY_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"records need their key columns, missing {missing}")
    return df.distinct()


def as_source_rows(records: DataFrame) -> DataFrame:
    """Envelope columns as the jobs use them, with the record time as arrival."""
    return records.select("key", "value", "topic", "partition", "offset",
                          F.col("timestamp").alias("arrival_ts"))


def kafka_log_source(records: DataFrame, ledger: DataFrame | None,
                     topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records of one topic a consumer still has to read.

    For each partition the ledger knows, records from its next offset on;
    for other partitions of the topic, all records (earliest). Payloads are
    returned as they are, NULL and malformed ones included.
    """
    starts = {} if ledger is None else stored_offsets(ledger, topic)
    return once_per_record(as_source_rows(records.where(still_to_read(starts, topic))))


def stored_offsets(ledger: DataFrame, topic: str = DEFAULT_TOPIC) -> dict[int, int]:
    """Next offset per partition of the topic, read from the ledger to the driver.

    There is one entry per Kafka partition, which bounds it.
    """
    return {int(r["partition"]): int(r["next_offset"]) for r in resume_offsets(ledger, topic).collect()}


def still_to_read(starts: Mapping[int, int], topic: str = DEFAULT_TOPIC) -> Column:
    """Whether a record of the topic lies at or after its partition's start.

    Partitions without a start are read from the earliest offset. Plain
    comparisons, so that they reach the scan and whole row groups are skipped.
    """
    known = ", ".join(str(p) for p in starts)
    after = [f"`partition` = {p} and `offset` >= {o}" for p, o in starts.items()]
    wanted = F.expr(" or ".join([f"`partition` not in ({known})", *after])) if starts else F.lit(True)
    return (F.col("topic") == F.lit(topic)) & wanted


def starting_offsets_option(starts: Mapping[int, int], partitions: Iterable[int],
                            topic: str = DEFAULT_TOPIC) -> str:
    """``startingOffsets`` JSON for the Kafka source, from ``stored_offsets``.

    The source wants an entry for every partition of the topic, so
    ``partitions`` lists them all; those without a stored offset start at the
    earliest (-2).
    """
    return json.dumps({topic: {str(p): starts.get(p, -2) for p in sorted(partitions)}})


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str,
                      topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None,
                      fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to the live topic as a stream of envelope rows.

    Spark tracks consumed offsets in the query checkpoint and never commits
    them through the consumer, so consumer auto-commit stays off. The hot
    province fills one Kafka partition, so ``minPartitions`` (default: the
    cluster's task slots) lets Spark split a large partition's share of a
    micro-batch over several tasks. The query stops if records expired before
    they were read, unless ``fail_on_data_loss`` is off. Needs the
    spark-sql-kafka package.
    """
    slots = spark.sparkContext.defaultParallelism
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("minPartitions", str(min_partitions or slots))
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_source_rows(reader.load())


def read_landed_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a landed topic folder (Parquet in the envelope schema) as a stream."""
    reader = spark.readStream.schema(KAFKA_ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_source_rows(reader.parquet(path))
