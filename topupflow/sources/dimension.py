"""The province dimension: code-to-name lookup from the province file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def province_dimension(lines: DataFrame) -> DataFrame:
    """One row per province code, from (line_no, value) lines ``CODE NAME``.

    Lines split on every single space, so two spaces give an empty name;
    tabs and other white space do not split. Lines with fewer than two
    tokens are skipped, further tokens ignored, and the line with the
    largest number wins for a repeated code.
    """
    tokens = F.split(F.col("value"), " ", -1)
    return (lines
            .where(F.col("value").isNotNull())
            .select("line_no", tokens.alias("tokens"))
            .where(F.size("tokens") >= 2)
            .select(F.col("tokens")[0].alias("province_code"),
                    F.col("tokens")[1].alias("province"), "line_no")
            .groupBy("province_code")
            .agg(F.max_by("province", "line_no").alias("province")))
