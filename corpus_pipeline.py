"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that its
predecessor kept, and returns a DataFrame. ``run`` writes each stage's result
as Parquet under the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm import decontamination, mixing, near_dedup, sharding, toxicity
from topupflow.llm.membership import without_listed
from topupflow.llm.row_ids import with_row_id
from topupflow.llm.tables import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    rows = with_row_id(docs, once=True)
    groups = near_dedup.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    copies = staged(groups.where("not kept").select(F.col("doc_id").alias("row_id")), "copies")
    return without_listed(rows, copies, "row_id").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = with_row_id(docs)
    overlaps = decontamination.find_overlaps(rows.select(F.col("row_id").alias("doc_id"), "row.text"),
                                             read_table(spark, data_dir, "benchmark"))
    leaks = staged(overlaps.select(F.col("doc_id").alias("row_id")).distinct(), "leaks")
    return without_listed(rows, leaks, "row_id").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.sample_mix(docs, mixing.BALANCED)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their training shard, eight of near-equal bytes."""
    return sharding.with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
