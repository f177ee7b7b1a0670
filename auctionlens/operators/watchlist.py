"""Running auctions, with the chance that each sells and what it will likely bring.

Both are learned from auctions that ended and had been read while they ran: a
logistic model of the counters at the time of the reading tells the chance, and
prices come from sales of the same car, made wider where there are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auctionlens.functions.text import utrim
from auctionlens.sources.workspace import materialize, saved_model

COUNTERS = ["bids", "views", "comments", "watchers"]
#: Sales' worth of weight that the typical price of all sales has in a car's price.
WIDER_SALES = 1.0
#: What is said without any ended auction to learn from.
EVEN_CHANCE, ANY_PRICE = 0.5, 10_000.0


@F.pandas_udf(T.StringType())
def decoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Text with its HTML references replaced by what they stand for, once."""
    for some in texts:
        yield some.map(lambda text: text if text is None or "&" not in text else unescape(text))


def car_in_url(url: Column) -> Column:
    """The car that a listing's address names, without year and number."""
    return F.regexp_extract(url, r"/(?:listing|auctions/[^/]+)/(?:\d{4}-)?([^/?]*?)(?:-\d+)?/?(?:\?.*)?$", 1)


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per auction: each value from the latest reading that has it."""
    order = F.struct("read_at", "seq")
    values = ["source", "title", "ends_at", *COUNTERS]
    rows = readings.groupBy("auction_url").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in values])
    known = {f"{c}_log": F.log1p(F.coalesce(F.greatest(F.col(c), F.lit(0)), F.lit(0)).cast("double")) for c in COUNTERS}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in COUNTERS}
    return rows.withColumns(known | missing).withColumn("car", car_in_url(F.col("auction_url")))


def with_sell_chance(running: DataFrame, ended: DataFrame) -> DataFrame:
    """`running` with sell_chance, learned from `ended` (the same columns, and `sold`, 0 or 1)."""
    if ended.select("sold").distinct().count() < 2:
        share = ended.select(F.coalesce(F.avg("sold"), F.lit(EVEN_CHANCE))).first()[0]
        return running.withColumn("sell_chance", F.lit(share))
    inputs = [f"{c}_{part}" for c in COUNTERS for part in ("log", "missing")]
    steps = [VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(labelCol="sold", maxIter=50, regParam=0.001)]
    scored = saved_model(ended.sparkSession, Pipeline(stages=steps).fit(ended)).transform(running)
    return scored.withColumn("sell_chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def with_expected_price(running: DataFrame, sales: DataFrame) -> DataFrame:
    """`running` with expected_price, from `sales` (car, price); a car that never sold is priced like all."""
    logs = sales.where("price > 0").select("car", F.ln("price").alias("log_price"))
    # A plain number, as tasks would get a subquery with its whole plan, which can't always be sent.
    usual = logs.select(F.coalesce(F.median("log_price"), F.ln(F.lit(ANY_PRICE)))).first()[0]
    cars = logs.groupBy("car").agg(F.count(F.lit(1)).alias("_sales"), F.median("log_price").alias("_log"))
    number = F.coalesce("_sales", F.lit(0))
    blended = (number * F.coalesce("_log", F.lit(0.0)) + WIDER_SALES * F.col("_usual")) / (number + WIDER_SALES)
    return running.withColumn("_usual", F.lit(usual)).join(cars, "car", "left").withColumn("expected_price", F.exp(blended)).drop("_sales", "_log", "_usual")


def watchlist(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """(source, auction_url, title, ends_at, sell_chance, expected_price) of every auction of `readings` not in `listings`.

    `listings` are stored auctions with auction_url, sale_type and price.
    """
    latest = materialize(latest_readings(readings), "readings")
    outcome = F.lower(utrim("sale_type"))
    stored = listings.where(outcome != "").select("auction_url", (outcome == "sold").cast("double").alias("sold"), "price")
    ended = materialize(latest.join(stored, "auction_url"), "ended-auctions")
    running = latest.join(listings.select("auction_url"), "auction_url", "left_anti")
    sales = stored.where("sold = 1").select(car_in_url(F.col("auction_url")).alias("car"), "price")
    found = with_expected_price(with_sell_chance(running, ended), sales)
    return found.select("source", "auction_url", decoded("title").alias("title"), F.col("ends_at").cast("timestamp_ntz").alias("ends_at"), "sell_chance", "expected_price")
