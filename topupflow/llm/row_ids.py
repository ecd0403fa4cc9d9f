"""Ids that tell rows apart where document ids are repeated or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm.membership import likely_listed, without_listed
from topupflow.llm.tables import staged


def with_row_id(documents: DataFrame, once: bool = False) -> DataFrame:
    """Each document as the struct ``row``, with a ``row_id`` for its id and text.

    This is the doc_id where no other row has it. Rows that share a doc_id, or
    have none, get larger ids made of a hash of both. Only rows that repeat id
    and text share a row_id; with ``once``, one of them is returned.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("row_id"))
    repeated = staged(rows.groupBy("row_id").count().where("count > 1 or row_id is null").select("row_id"),
                      "repeated-ids")
    if repeated.isEmpty():
        return rows
    shared = (likely_listed(rows, repeated, "row_id").join(repeated, "row_id", "left_semi")
              .select("row", "row_id").union(rows.where("row_id is null")))
    hashed = F.shiftrightunsigned(F.xxhash64("row_id", "row.text"), 2).bitwiseOR(F.lit(1 << 62))
    shared = shared.withColumn("row_id", hashed)
    return (without_listed(rows, repeated, "row_id").where("row_id is not null")
            .union(shared.dropDuplicates(["row_id"]) if once else shared))
