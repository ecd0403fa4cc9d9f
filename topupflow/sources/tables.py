"""Access to the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads.
TOPUP_LOG = "topup_log"
TOPUP_LOG_FILE = "topup_log_file"
PROVINCE_LINES = "province_lines"
OFFSET_LEDGER = "offset_ledger"
FAILED_STORE = "pay_failed_province_hourly"
TOP_STORE = "order_top10_province"
HOURLY_STORE = "pay_profile_hourly"
LAST_MINUTE_STORE = "pay_now_province_hourly"
OVERVIEW_STORE = "overview_kv"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet dataset inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def needs_spreading(df: DataFrame) -> bool:
    """Whether a scan yields fewer splits than the cluster has task slots."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread_for_row_work(df: DataFrame, needed: bool | None = None) -> DataFrame:
    """Spread rows over all task slots when the scan yields fewer splits.

    A landed file written as a single row group is read by one task, which
    would then do all of the per-row JSON parsing alone. When the scan has
    fewer splits than the cluster has task slots, the rows are dealt out
    round-robin first. Round-robin, not by key: a hot key (or a record copied
    many times) must not land in one task. A large input already arrives in
    many splits and is left as it is. ``needed`` passes a decision already
    taken for the same table.
    """
    if needed is None:
        needed = needs_spreading(df)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if needed else df
