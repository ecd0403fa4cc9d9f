"""The lookup of province names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions.fields import UNKNOWN_PROVINCE


def enrich_province(df: DataFrame, dimension: DataFrame, code_column: str = "province_code") -> DataFrame:
    """Add ``province``: the dimension's name for the exact code, else the shared label.

    A left join, so no row is lost; codes the dimension lacks (and NULL
    codes) all get the unknown-province label and then group and rank like
    any other province. Spark broadcasts the dimension if its files are below the
    session's broadcast threshold, as a province file is.
    """
    names = dimension.select(F.col("province_code").alias("_dim_code"),
                             F.col("province").alias("_dim_name"))
    return (df.join(names, F.col(code_column) == F.col("_dim_code"), "left")
            .withColumn("province", F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN_PROVINCE)))
            .drop("_dim_code", "_dim_name"))
