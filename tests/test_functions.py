"""Column expressions on small, odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from auctionlens.functions.dates import era_of, quarter_label, sale_ts, validated_year
from auctionlens.functions.text import count_or_zero, nullify, number_truncated, utrim


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_and_trimming(spark):
    got = one_col(spark, ["", "NA", "n/a", "#N/A", "<NA>", " nan ", "x", None], nullify)
    assert got == [None, None, None, None, None, " nan ", "x", None]
    assert one_col(spark, ["  a b\t\n", "  "], utrim) == ["a b", ""]


def test_counts(spark):
    values = ["12,345 views", "1.2k", "", None, "none", "$52,500", "USD $7", "0"]
    assert one_col(spark, values, count_or_zero) == [12345, 1, 0, 0, 0, 52500, 7, 0]
    assert one_col(spark, ["$1,234.56"], lambda c: count_or_zero(c, "$,")) == [1234]


def test_years(spark):
    assert one_col(spark, ["2004.0", "1899", "abc", "3000", "0", None], number_truncated) == [
        2004, 1899, None, 3000, 0, None,
    ]
    df = spark.createDataFrame(
        [("2004.0", "x"), ("1899", "1967 MG Midget"), (None, "Porsche 911 2099 1990"), ("3000", None)],
        "y string, m string",
    )
    got = [r[0] for r in df.select(validated_year(F.col("y"), F.col("m"), 2027)).collect()]
    assert got == [2004, 1967, None, None]
    compat = [r[0] for r in df.select(validated_year(F.col("y"), F.col("m"), 2027, compat=True)).collect()]
    assert compat == [2004, None, None, None]


def test_quarters_and_eras(spark):
    got = one_col(spark, ["3/4/24", "2024-12-31", "December 1, 2019", "Dec 1, 2019", "13/1/24", "x"],
                  lambda c: quarter_label(sale_ts(c)))
    assert got == ["2024Q1", "2024Q4", "2019Q4", "2019Q4", None, None]
    eras = one_col(spark, [1949, 1950, 1969, 1970, 1989, 1990, 2009, 2010, None], era_of, "int")
    assert eras == ["Pre-War", "Classic", "Classic", "Modern Classic", "Modern Classic", "Modern", "Modern",
                    "Contemporary", None]


def test_as_of_is_a_parameter(spark):
    df = spark.createDataFrame([("2027",)], "y string")
    assert df.select(validated_year(F.col("y"), F.lit(None), dt.datetime(2024, 1, 1).year + 2)).first()[0] is None
