"""Hiding who a log record is about, while all reports stay the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHONE_FIELDS = ("payPhoneNo", "phoneno")


def token(value: Column, kind: str, secret: str) -> Column:
    """A keyed digest of the value: equal values have equal tokens, and only the secret links them."""
    keyed = F.concat(F.lit(f"{secret}:{kind}:"), value, F.lit(f":{secret}"))
    return F.concat(F.lit(f"{kind}-"), F.sha2(keyed.cast("binary"), 256))


def with_tokens(parsed: DataFrame, secret: str) -> DataFrame:
    """Parsed records whose phone numbers and client addresses are tokens.

    In messages, each run of exactly 11 digits is a phone number. The secret is
    part of the query plan, so keep Spark's event logs as private as the secret.
    """
    runs = F.regexp_extract_all("retMsg", F.lit("[0-9]+|[^0-9]+"), F.lit(0))
    message = F.array_join(F.transform(runs, lambda run: F.when(
        run.rlike(r"\A[0-9]{11}\z"), token(run, "phone", secret)).otherwise(run)), "")
    return parsed.withColumns({
        **{field: token(F.col(field), "phone", secret) for field in PHONE_FIELDS},
        "clientIp": token(F.col("clientIp"), "address", secret), "retMsg": message})
