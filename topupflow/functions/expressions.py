"""Column expressions for parsing and classifying top-up log records.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.functions.fields import (
    ABSENT_HOUR, ABSENT_TIME, ORDER_OK_CODE, ORDER_SERVICE, PANE_SECONDS,
    RECHARGE_OK_MESSAGE, RECHARGE_SERVICE, TIME_OFFSET,
)

CORRUPT_COLUMN = "_corrupt_record"

# Strict JSON: double quotes only, no NaN/Infinity, no leading zeros, no
# unquoted names or control characters. A record that breaks any rule is
# kept and flagged instead of failing the job.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
}

# A fee is an optional sign and decimal digits, spaces around allowed; it
# must also fit in 64 bits, which the cast checks.
FEE_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# A request time is exactly 17 digits, yyyyMMddHHmmssSSS.
TIME_PATTERN = r"\A[0-9]{17}\z"
# The 17 digits with a dot before the milliseconds and the zone offset
# appended, which is how Spark's parser reads them reliably.
DOTTED_TIME_FORMAT = "yyyyMMddHHmmss.SSSXXX"

PANE_MICROS = PANE_SECONDS * 1_000_000


# A number right after a colon outside strings, written so that the JSON reader would
# rewrite it: with a fraction or an exponent, or -0. The first pattern finds texts that
# may hold one, the second the place. All repeats are possessive, so matching takes time
# in proportion to the text and no stack.
MAY_REWRITE_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE])"
REWRITTEN_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|:(?!\s*+-?[0-9]))*+:\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}])")


def with_literal_numbers(text: Column) -> Column:
    """The JSON text with its numbers in quotes where parsing would rewrite them.

    ``12.50``, ``1e3`` and ``-0`` then come back as they were written.
    """
    return F.when(text.rlike(MAY_REWRITE_PATTERN),
                  F.regexp_replace(text, REWRITTEN_NUMBER_PATTERN, '$1"$2"')).otherwise(text)


def parse_schema(fields: Sequence[str]) -> T.StructType:
    """All requested fields as nullable strings, plus the corrupt flag column."""
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in fields]
        + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Struct of the named top-level fields of a JSON object text.

    Names match exactly (case-sensitive) and a repeated key keeps its last
    value. Strings come back unchanged, numbers and booleans as they are written,
    nested values as JSON text, JSON null as NULL. The struct is NULL for
    empty or blank text and has ``_corrupt_record`` set when the text is not
    one strict JSON object.
    """
    return F.from_json(with_literal_numbers(text), parse_schema(fields), STRICT_JSON_OPTIONS)


def json_is_bad(text: Column, parsed: Column) -> Column:
    """True when the text is missing or is not one JSON object."""
    return (text.isNull() | parsed.isNull()
            | parsed.getField(CORRUPT_COLUMN).isNotNull())


def _fee_value(raw: Column) -> Column:
    return F.when(raw.rlike(FEE_PATTERN), F.trim(raw).try_cast("bigint"))


def fee_is_valid(raw: Column) -> Column:
    """An absent fee is valid (it means 0); a present one must be an integer."""
    return raw.isNull() | _fee_value(raw).isNotNull()


def fee_fen(raw: Column) -> Column:
    """Fee in fen: 0 when absent, the integer value when valid, else NULL."""
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(_fee_value(raw))


def _compact_time_to_millis(text: Column) -> Column:
    dotted = F.concat(F.substring(text, 1, 14), F.lit("."),
                      F.substring(text, 15, 3), F.lit(TIME_OFFSET))
    return F.unix_millis(F.try_to_timestamp(dotted, F.lit(DOTTED_TIME_FORMAT)))


def time_millis(raw: Column) -> Column:
    """Epoch milliseconds of a 17-digit local request time.

    An absent time stands for the format's default, which is epoch 0.
    A present time that is not 17 digits forming a real date gives NULL.
    """
    return (F.when(raw.isNull(), _compact_time_to_millis(F.lit(ABSENT_TIME)))
            .when(raw.rlike(TIME_PATTERN), _compact_time_to_millis(raw)))


def time_is_invalid(raw: Column) -> Column:
    """True for a present time that cannot be read."""
    return raw.isNotNull() & time_millis(raw).isNull()


def request_hour(start_time: Column) -> Column:
    """Characters 9-10 of the start time as written, '08' when absent."""
    return F.when(start_time.isNull(), F.lit(ABSENT_HOUR)).otherwise(
        F.substring(start_time, 9, 2))


def is_order(service_name: Column | None = None, result_code: Column | None = None,
             reject_reason: Column | None = None) -> Column:
    """A usable payment notice whose result code is the success code."""
    service_name = F.col("service_name") if service_name is None else service_name
    result_code = F.col("result_code") if result_code is None else result_code
    reject_reason = F.col("reject_reason") if reject_reason is None else reject_reason
    return (reject_reason.isNull() & (service_name == F.lit(ORDER_SERVICE))
            & (result_code == F.lit(ORDER_OK_CODE)))


def is_recharge(service_name: Column | None = None, result_msg: Column | None = None,
                reject_reason: Column | None = None) -> Column:
    """A usable recharge request whose message is exactly the success text."""
    service_name = F.col("service_name") if service_name is None else service_name
    result_msg = F.col("result_msg") if result_msg is None else result_msg
    reject_reason = F.col("reject_reason") if reject_reason is None else reject_reason
    return (reject_reason.isNull() & (service_name == F.lit(RECHARGE_SERVICE))
            & (result_msg == F.lit(RECHARGE_OK_MESSAGE)))


def pane_index(ts: Column) -> Column:
    """Number of the 6-second pane holding a timestamp, counted from the epoch."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(PANE_MICROS))) / F.lit(PANE_MICROS)).cast("bigint")


def pane_start(ts: Column) -> Column:
    """The timestamp rounded down to a multiple of 6 seconds since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(PANE_MICROS)))


def tick_after(ts: Column) -> Column:
    """The first multiple of 6 seconds since the epoch strictly after ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(PANE_MICROS)) + F.lit(PANE_MICROS))


def tick_timestamp(index: Column) -> Column:
    """Timestamp of a tick or pane given its index."""
    return F.timestamp_micros(index * F.lit(PANE_MICROS))
