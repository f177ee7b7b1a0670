"""Headed CSV files of listing histories, the interchange format of the stored files.

Writing keeps every value exact: quotes are doubled, embedded commas and
newlines are quoted, leading and trailing spaces are kept, and an empty
string (written as ``""``) stays distinct from a null (an empty field).
Reading maps columns by header name, one read per header layout, and turns
the null-like tokens of those files into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auctionlens.functions.text import nullify
from auctionlens.sources.store import VersionedTable, data_files, first_line, path_exists

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# An unquoted empty field reads as null and a quoted one ("") as the empty
# string; the null marker is set to a control character that never occurs
# in listing text, so no real cell value is mistaken for it.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

ATTRIBUTE_PREFIX = "attr_"


def flatten_attributes(df: DataFrame, labels: list[str]) -> DataFrame:
    """Replace the attributes array with one text column per label."""
    if "attributes" not in df.columns:
        return df
    cols = [F.col(c) for c in df.columns if c != "attributes"]
    for label in labels:
        cols.append(_attribute_value(label).alias(ATTRIBUTE_PREFIX + label))
    return df.select(*cols)


def _attribute_value(label: str) -> F.Column:
    hit = F.filter(F.col("attributes"), lambda e: e["label"] == F.lit(label))
    return F.try_element_at(hit, F.lit(-1))["value"]


def attribute_labels(df: DataFrame) -> list[str]:
    """Distinct attribute labels: the column set of the flattened file.

    Labels are page field names, a short list that does not grow with rows.
    """
    if "attributes" not in df.columns:
        return []
    rows = df.select(F.explode("attributes.label").alias("l")).distinct().collect()
    return sorted(r["l"] for r in rows if r["l"] is not None)


def write_listings_csv(df: DataFrame, path: str) -> None:
    """Write a history as headed CSV (no index column), all values as text,
    and read it back: a file that lost or changed a value raises."""
    flat = flatten_attributes(df, attribute_labels(df))
    text = flat.select(*[F.col(c).cast("string").alias(c) for c in flat.columns])
    text.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    if _content(text) != _content(read_csv_text(df.sparkSession, path)):
        raise ValueError(f"{path} does not hold the rows written to it")


def _content(df: DataFrame) -> tuple:
    """Row count and order-free checksum of all values; null and '' differ."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first())


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files below a folder, with every column as text, exactly.

    Cells belong to columns by the header of their own file.  Files with the
    same header share one scan; a column that a file lacks is null for its rows.
    """
    layouts: dict[str, list[str]] = {}
    for file in data_files(spark, path):
        header = first_line(spark, file)
        if header:
            layouts.setdefault(header, []).append(file)
    out = None
    for files in layouts.values():
        names = spark.read.options(**READ_OPTIONS).csv(files[0]).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        part = spark.read.options(**READ_OPTIONS, enforceSchema="false").schema(schema).csv(files)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return spark.createDataFrame([], T.StructType()) if out is None else out


class CsvVersions(VersionedTable):
    """Versions kept as headed CSV, read back with the types of `schema`."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        super().__init__(spark, root)
        self.schema = schema

    def load(self, path: str) -> DataFrame:
        text = read_csv_text(self.spark, path)
        return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def save(self, df: DataFrame, path: str) -> None:
        df.select(*[F.col(f.name).cast("string") for f in self.schema.fields]).write.mode("overwrite").options(
            **WRITE_OPTIONS).csv(path)


def read_listings_csv(spark: SparkSession, path: str, tag: str | None = None) -> DataFrame:
    """Read one header layout; null-like cells become null."""
    df = read_csv_text(spark, path)
    out = df.select(*[nullify(F.col(c)).alias(c) for c in df.columns])
    return out.withColumn("data_source", F.lit(tag)) if tag else out


def read_layouts(spark: SparkSession, locations: list[tuple[str, str]]) -> DataFrame:
    """Union of several CSV locations, each read on its own header and
    matched by column name."""
    out = None
    for tag, path in locations:
        if not path_exists(spark, path):
            continue
        part = read_listings_csv(spark, path, tag)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def load_listings(spark: SparkSession, locations: list[str]) -> DataFrame | None:
    """Listings from the first location that exists, None when none does or it
    holds no file.  Files that cannot be read raise.

    `seq` orders the listings; files without it are taken in stored order.
    """
    for path in locations:
        if path_exists(spark, path):
            df = read_listings_csv(spark, path)
            order = F.col("seq").cast("long") if "seq" in df.columns else F.monotonically_increasing_id()
            return df.withColumn("seq", order) if df.columns else None
    return None
