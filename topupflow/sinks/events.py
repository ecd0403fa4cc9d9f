"""The event table: typed events on storage, divided by local date and hour.

Later jobs read typed columns of the hours they need instead of parsing the log
again. Loads may overlap and be repeated: a record that the table already has is
left out, so each is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.functions.fields import EVENT_FIELDS, RECORD_KEY_COLUMNS
from topupflow.operators.copies import once_per_record, split_by_keys
from topupflow.operators.joins import enrich_province
from topupflow.operators.normalize import EVENT_COLUMNS, event_fields
from topupflow.operators.parse import KAFKA_IDENTITY, parse_payloads
from topupflow.sinks.store import HadoopFiles

HOUR = ("arrival_date", "arrival_hour")
LOCAL_HOURS = 8


class EventTable:
    """Events and, apart from them, rejected records with their payload, under ``path``.

    Both lie in folders by date and hour of arrival, local time at +08:00. Run one
    load at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def load(self, records: DataFrame, dimension: DataFrame) -> None:
        """Add the envelope rows that the table does not have yet.

        Copies of a record arrive at the same time, so only hours that occur in
        ``records`` are looked through. One write adds events and rejected
        records together. If it breaks off, running the load again completes it.
        """
        # Hours since the epoch in local time, whatever the session's time zone.
        hours = F.floor(F.unix_seconds("arrival_ts") / 3600) + LOCAL_HOURS
        timed = records.withColumns({"arrival_date": F.date_from_unix_date(F.floor(hours / 24).cast("int")),
                                     "arrival_hour": F.pmod(hours, F.lit(24)).cast("int")})
        fresh = self._not_loaded(once_per_record(timed))
        parsed = parse_payloads(fresh, EVENT_FIELDS, KAFKA_IDENTITY, keep=("value", *HOUR))
        events = parsed.select(*event_fields(KAFKA_IDENTITY), "value", *HOUR)
        rejected = F.col("reject_reason").isNotNull()
        (enrich_province(events, dimension)
         .select(*EVENT_COLUMNS, F.when(rejected, F.col("value")).alias("value"),
                 F.when(rejected, "rejects").otherwise("events").alias("kind"), *HOUR)
         # Rows of an hour go to few files, and a busy hour to several tasks.
         .hint("rebalance", "kind", *HOUR)
         .write.mode("append").partitionBy("kind", *HOUR).parquet(self.path))

    def _not_loaded(self, timed: DataFrame) -> DataFrame:
        if not HadoopFiles(self.spark, self.path).exists("_SUCCESS"):
            return timed
        # One row per day of the load reaches the driver, to read only those folders.
        days = [r[0] for r in timed.select("arrival_date").distinct().collect()]
        loaded = self._rows().where(F.col("arrival_date").isin(days)).select(*RECORD_KEY_COLUMNS)
        new, others = split_by_keys(timed, loaded, RECORD_KEY_COLUMNS)
        return new.unionByName(others.join(loaded, list(RECORD_KEY_COLUMNS), "left_anti").select(*timed.columns))

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def events(self) -> DataFrame:
        """Usable events."""
        return self._rows().where("kind = 'events'").select(*EVENT_COLUMNS, *HOUR)

    def rejects(self) -> DataFrame:
        """Rejected records with the first reason and the raw payload."""
        return self._rows().where("kind = 'rejects'").select(*KAFKA_IDENTITY, "reject_reason", "value", *HOUR)

    def hours(self) -> DataFrame:
        """Events, rejected records and amount per date and hour."""
        usable = F.col("reject_reason").isNull()
        return (self._rows().groupBy(*HOUR)
                .agg(F.count_if(usable).alias("event_count"), F.count_if(~usable).alias("reject_count"),
                     F.coalesce(F.sum(F.when(usable, F.col("fee_fen"))), F.lit(0)).cast("bigint").alias("fee_fen")))
