"""Reading the stored tables.

Every table lives as ``<base>/<name>.parquet``; ``base`` is any Hadoop URI.
Reads go through the Parquet reader so that Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

# Declared columns of the two stored listing histories (raw text, as stored).
BAT_COLUMNS = [
    "auction_url", "sale_type", "sale_date", "sale_amount", "comments", "bids", "views",
    "watchers", "end_date", "end_timestamp", "title", "model", "year", "seller_type", "make",
    "era", "origin", "category", "location", "partner", "error",
]
CNB_COLUMNS = [
    "model", "make", "vin", "engine", "drivetrain", "transmission", "body_style",
    "exterior_color", "interior_color", "title_status", "location", "mileage", "sale_amount",
    "sale_date", "sale_type", "bids", "views", "comments", "seller", "auction_url", "year",
    "scraped_date",
]

ATTRIBUTES_TYPE = T.ArrayType(
    T.StructType([T.StructField("label", _S), T.StructField("value", _S)])
)

BAT_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, _S) for c in BAT_COLUMNS]
    + [T.StructField("attributes", ATTRIBUTES_TYPE)]
)
CNB_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())] + [T.StructField(c, _S) for c in CNB_COLUMNS]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Named access to the tables under one base location."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
