"""Parsing payloads into named log fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.functions.expressions import json_is_bad, parse_json_object
from topupflow.functions.fields import LOG_FIELDS
from topupflow.operators.copies import once_per_record

KAFKA_IDENTITY = ("topic", "partition", "offset", "arrival_ts")
FILE_IDENTITY = ("file_name", "line_no")


def payload_text(df: DataFrame, column: str = "value"):
    """The payload as text for the JSON parser.

    Binary payloads are cast without a separate UTF-8 repair pass: the JSON
    reader decodes the bytes itself and turns each invalid byte sequence
    into U+FFFD, which is exactly what the repair would have done.
    """
    if isinstance(df.schema[column].dataType, T.BinaryType):
        return F.col(column).cast("string")
    return F.col(column)


def parse_payloads(df: DataFrame, fields: Sequence[str] = LOG_FIELDS,
                   identity: Sequence[str] = KAFKA_IDENTITY, value_column: str = "value",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Identity columns, ``bad_json`` and one string column per requested field.

    A payload that is NULL, empty or not one strict JSON object gives
    ``bad_json = true`` and every field NULL; the row is kept, never fails
    the job. ``keep`` names further input columns carried along unchanged.
    """
    carried = list(identity) + [c for c in keep if c not in identity]
    text = payload_text(df, value_column)
    staged = df.select(*carried, text.alias("_text"))
    staged = staged.select(*carried, "_text",
                           parse_json_object(F.col("_text"), fields).alias("_parsed"))
    bad = json_is_bad(F.col("_text"), F.col("_parsed"))
    parsed = F.struct(bad.alias("bad_json"),
                      *[F.when(~bad, F.col("_parsed").getField(name)).alias(name)
                        for name in fields])
    # The fields leave through a one-row generator. Catalyst pushes filters
    # through projections by copying their expressions, which would put the
    # JSON parse into every pushed filter and parse each record twice; it
    # does not push a filter on generated columns below the generator, so
    # filters on parsed fields run once, after the parse (and still before
    # any shuffle). Filters on carried columns, such as the arrival time,
    # still reach the scan.
    return staged.select(*carried, F.inline(F.array(parsed)))


def parse_logs(records: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """One row per Kafka record with its 26 log fields and the ``bad_json`` flag.

    ``records`` are envelope rows with ``arrival_ts`` (see
    ``sources.kafka.as_source_rows``). Copies of a record collapse to one row
    before they are parsed.
    """
    return parse_payloads(once_per_record(records), fields)
