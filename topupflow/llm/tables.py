"""Reading a corpus folder's tables and staging intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from topupflow.session import checkpoint_root


# What a task reads and hands to a Python worker at once. Texts are long: Spark's
# defaults of thousands of rows would hold tens of megabytes several times over.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 21,
    "spark.sql.parquet.columnarReaderBatchSize": 500,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; also sets the session to batches fit for long texts."""
    for setting, value in BATCH_SETTINGS.items():
        spark.conf.set(setting, value)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    It cuts the lineage of loops and spares a second run of costly steps. Lost
    executors take nothing with them, since the files are on shared storage.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
