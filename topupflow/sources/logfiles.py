"""Archived JSON-lines log files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_file_scan(lines: DataFrame) -> DataFrame:
    """Non-blank lines of the log files, each one log record.

    Input rows are (file_name, line_no, value). A line that is empty or only
    white space is dropped; one trailing carriage return is removed; nothing
    else changes, so repeated and truncated lines stay as they are.
    """
    value = F.col("value")
    stripped = F.when(value.endswith("\r"),
                      F.expr("substring(value, 1, char_length(value) - 1)")).otherwise(value)
    return (lines
            .where(value.isNotNull() & ~value.rlike(r"^\s*$"))
            .select("file_name", "line_no", stripped.alias("value")))
