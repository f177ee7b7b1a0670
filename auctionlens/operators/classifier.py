"""Will an auction sell?  A logistic model over stored listings.

Features are the auction's counters (bids, views, comments, watchers), its
model year and its make; the label is whether the stored sale type is
'sold'.  Training and scoring run on Spark ML, distributed over executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.text import count_or_zero, nullify, number_truncated, utrim
from auctionlens.sources.workspace import saved_model

COUNTERS = ["bids", "views", "comments", "watchers"]


def features(listings: DataFrame) -> DataFrame:
    """Numeric features and the label from raw stored listing columns."""
    cols = listings.columns

    def opt(name: str):
        return nullify(F.col(name)) if name in cols else F.lit(None).cast("string")

    year = number_truncated(opt("year"))
    sold = F.lower(utrim(opt("sale_type")))
    return listings.select(
        "auction_url",
        *[count_or_zero(opt(c)).cast("double").alias(f"{c}_n") for c in COUNTERS],
        F.when(year.between(1900, 2100), year).otherwise(F.lit(0)).cast("double").alias("year_n"),
        F.coalesce(year.between(1900, 2100), F.lit(False)).cast("double").alias("has_year"),
        F.coalesce(F.lower(utrim(opt("make"))), F.lit("unknown")).alias("make_key"),
        F.when(sold.isNotNull(), (sold == "sold").cast("double")).alias("label"),
    )


def pipeline(max_iter: int = 50) -> Pipeline:
    numeric = [f"{c}_n" for c in COUNTERS] + ["year_n", "has_year"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="make_key", outputCol="make_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["make_idx"], outputCols=["make_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["make_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.1,
                               standardization=True),
        ]
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on the labelled rows, kept in executor memory for the iterations
    (recomputed from their lineage if an executor is lost)."""
    rows = labelled.filter(F.col("label").isNotNull()).persist()
    try:
        return saved_model(rows.sparkSession, pipeline().fit(rows))
    finally:
        rows.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("probability_sold", vector_to_array("probability")[1])
