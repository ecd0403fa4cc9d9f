"""One data folder's tables, with the derived inputs every report shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.normalize import (
    EVENT_COLUMNS, file_events, normalize_events, unenriched_events,
)
from topupflow.operators.windows import time_span_ticks
from topupflow.sources import tables
from topupflow.sources.dimension import province_dimension
from topupflow.sources.kafka import as_source_rows
from topupflow.sources.logfiles import log_file_scan


class TopupData:
    """Tables of one data folder: the landed topic, log files, dimension, ledger.

    Each job opens the folder anew, so records that landed since the last job
    count and move the default tick.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def records(self, since_micros: int | None = None,
                until_micros: int | None = None) -> DataFrame:
        """Envelope rows of the landed topic, copies included.

        Time bounds apply to the record timestamp before anything else, so
        they reach the Parquet scan as pushed filters.
        """
        raw = self.table(tables.TOPUP_LOG)
        if since_micros is not None:
            raw = raw.where(F.col("timestamp") >= F.timestamp_micros(F.lit(since_micros)))
        if until_micros is not None:
            raw = raw.where(F.col("timestamp") < F.timestamp_micros(F.lit(until_micros)))
        return tables.spread_for_row_work(as_source_rows(raw), self._spread_topic)

    @cached_property
    def _spread_topic(self) -> bool:
        return tables.needs_spreading(self.table(tables.TOPUP_LOG))

    @cached_property
    def _spread_lines(self) -> bool:
        return tables.needs_spreading(self.table(tables.TOPUP_LOG_FILE))

    @cached_property
    def dimension(self) -> DataFrame:
        return province_dimension(self.table(tables.PROVINCE_LINES))

    def events(self, since_micros: int | None = None, until_micros: int | None = None,
               columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
        """Normalized events, one per Kafka record, with the chosen columns."""
        return normalize_events(self.records(since_micros, until_micros), self.dimension, columns=columns)

    def plain_events(self, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Events without the province name, for jobs that do not group by it."""
        return unenriched_events(self.records(), columns=columns)

    @cached_property
    def span(self) -> tuple[int, int] | None:
        """(first, last) tick of the topic's arrival times, in epoch micros."""
        return time_span_ticks(self.table(tables.TOPUP_LOG), "timestamp")

    @cached_property
    def default_as_of(self) -> int | None:
        """First 6-second tick strictly after the newest record."""
        return None if self.span is None else self.span[1]

    def lines(self) -> DataFrame:
        """Non-blank archived log lines."""
        return log_file_scan(tables.spread_for_row_work(self.table(tables.TOPUP_LOG_FILE),
                                                        self._spread_lines))

    def line_events(self) -> DataFrame:
        """Events built from archived log lines."""
        return file_events(self.lines(), self.dimension)


# DuckDB SQL over the same tables, stating independently of Spark what the
# events are: the landed records once each, their payload decoded, every
# top-level key's last value, defaults, fee and time checks, and the province
# lookup. Queries below append a final SELECT to these common expressions.
# (Payload bytes that are not UTF-8 only ever change message text, which no
# query using these expressions outputs.)
EVENTS_CTES_SQL = r"""
WITH
records AS (
    SELECT DISTINCT topic, "partition", "offset",
           make_timestamp(epoch_us("timestamp")) AS arrival_ts, value
    FROM topup_log
),
texts AS (
    SELECT topic, "partition", "offset", arrival_ts,
           CASE WHEN value IS NULL THEN NULL ELSE decode(value, 'replace') END AS body
    FROM records
),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM texts
),
entries AS (
    SELECT o.topic, o."partition", o."offset", j.key, arg_max(j.value, j.id) AS v
    FROM objects o, json_each(CASE WHEN o.is_object THEN o.body ELSE '{}' END) j
    GROUP BY ALL
),
parsed AS (
    SELECT o.topic, o."partition", o."offset", o.arrival_ts, NOT o.is_object AS bad_json,
           max(CASE WHEN e.key = 'serviceName' THEN e.v ->> '$' END) AS serviceName,
           max(CASE WHEN e.key = 'chargefee' THEN e.v ->> '$' END) AS chargefee,
           max(CASE WHEN e.key = 'provinceCode' THEN e.v ->> '$' END) AS provinceCode,
           max(CASE WHEN e.key = 'gateway_id' THEN e.v ->> '$' END) AS gateway_id,
           max(CASE WHEN e.key = 'startReqTime' THEN e.v ->> '$' END) AS startReqTime,
           max(CASE WHEN e.key = 'endReqTime' THEN e.v ->> '$' END) AS endReqTime,
           max(CASE WHEN e.key = 'bussinessRst' THEN e.v ->> '$' END) AS bussinessRst,
           max(CASE WHEN e.key = 'retMsg' THEN e.v ->> '$' END) AS retMsg,
           max(CASE WHEN e.key = 'orderId' THEN e.v ->> '$' END) AS orderId
    FROM objects o LEFT JOIN entries e USING (topic, "partition", "offset")
    GROUP BY o.topic, o."partition", o."offset", o.arrival_ts, o.is_object
),
checked AS (
    SELECT *,
           CASE WHEN chargefee IS NULL THEN 0::BIGINT
                WHEN regexp_full_match(chargefee, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(chargefee) AS BIGINT) END AS fee,
           CASE WHEN startReqTime IS NULL THEN 0::BIGINT
                WHEN regexp_full_match(startReqTime, '[0-9]{17}')
                THEN epoch_ms(try_strptime(startReqTime || '+0800', '%Y%m%d%H%M%S%g%z')) END AS start_ms,
           CASE WHEN endReqTime IS NULL THEN 0::BIGINT
                WHEN regexp_full_match(endReqTime, '[0-9]{17}')
                THEN epoch_ms(try_strptime(endReqTime || '+0800', '%Y%m%d%H%M%S%g%z')) END AS end_ms
    FROM parsed
),
dim AS (
    SELECT t[1] AS province_code, arg_max(t[2], line_no) AS province
    FROM (SELECT line_no, string_split(value, ' ') AS t FROM province_lines
          WHERE value IS NOT NULL)
    WHERE len(t) >= 2
    GROUP BY 1
),
events AS (
    SELECT c.topic, c."partition", c."offset", c.arrival_ts,
           coalesce(c.serviceName, '') AS service_name,
           c.fee AS fee_fen,
           coalesce(c.provinceCode, '') AS province_code,
           coalesce(d.province, '未知省份') AS province,
           coalesce(c.gateway_id, '') AS gateway_id,
           c.end_ms - c.start_ms AS duration_ms,
           CASE WHEN c.startReqTime IS NULL THEN '08' ELSE substr(c.startReqTime, 9, 2) END AS hour,
           coalesce(c.bussinessRst, '') AS result_code,
           coalesce(c.retMsg, '') AS result_msg,
           c.orderId AS order_id,
           CASE WHEN c.bad_json THEN 'bad_json'
                WHEN c.chargefee IS NOT NULL AND c.fee IS NULL THEN 'bad_fee'
                WHEN (c.startReqTime IS NOT NULL AND c.start_ms IS NULL)
                  OR (c.endReqTime IS NOT NULL AND c.end_ms IS NULL) THEN 'bad_time'
           END AS reject_reason
    FROM checked c LEFT JOIN dim d ON coalesce(c.provinceCode, '') = d.province_code
),
classified AS (
    SELECT *,
           reject_reason IS NULL AND service_name = 'payNotifyReq' AND result_code = '0000' AS is_order,
           reject_reason IS NULL AND service_name = 'sendRechargeReq' AND result_msg = '成功' AS is_recharge
    FROM events
),
as_of AS (
    SELECT (epoch_us(max("timestamp")) // 6000000 + 1) * 6000000 AS tick,
           (epoch_us(min("timestamp")) // 6000000 + 1) * 6000000 AS first_tick
    FROM topup_log
)
"""
