"""Replaying archived log files as a stream of new files.

Lines carry no arrival time, so only the reports of running totals exist here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupflow.operators.joins import enrich_province
from topupflow.operators.normalize import unenriched_events
from topupflow.sinks import serving
from topupflow.streaming.totals import RunningReports


def read_log_file_stream(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Non-blank lines of the text files arriving under ``folder``.

    Lines end at ``\\n`` alone; one trailing carriage return is dropped, while
    one inside a line belongs to its record. Blank lines are dropped.
    """
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("lineSep", "\n"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder).withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    return (lines.where(~F.col("value").rlike(r"^\s*$"))
            .select(F.col("_metadata.file_path").alias("file_name"), "value"))


class FileReplayReports(RunningReports):
    """Overview, top-provinces and hourly stores kept from archived log lines."""

    def __init__(self, spark: SparkSession, dimension: DataFrame, checkpoint: str,
                 stores: serving.ServingStores):
        super().__init__(spark, checkpoint, stores)
        self.dimension = dimension

    def start(self, lines: DataFrame, trigger_seconds: int | None = 6, available_now: bool = False) -> StreamingQuery:
        """Start the query over a stream of lines."""
        events = enrich_province(unenriched_events(lines, ("file_name",), dedupe=False), self.dimension)
        return super().start(events, trigger_seconds, available_now)
