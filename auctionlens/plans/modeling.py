"""Training and checking the sale-outcome model on the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.operators import classifier, history
from auctionlens.sources.tables import Tables

# Share of deduplicated listings held out to measure the model, and the seed
# of that split.
HELD_OUT = 0.2
SPLIT_SEED = 20250630


def labelled_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored listing (each site's dedup rule) with features."""
    t = Tables(spark, base)
    bat = classifier.features(history.keep_last(t.bat_listings)).withColumn("data_source", F.lit("BAT"))
    cnb = classifier.features(history.keep_first(t.cnb_listings)).withColumn("data_source", F.lit("CNB"))
    return bat.unionByName(cnb).filter(F.col("label").isNotNull())


def sale_outcome_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Held-out predictions of the sale-outcome model trained on the rest."""
    rows = labelled_listings(spark, base)
    held_out = F.pmod(F.xxhash64("auction_url", F.lit(SPLIT_SEED)), F.lit(1000)) < round(1000 * HELD_OUT)
    train, test = rows.where(~held_out), rows.where(held_out)
    model = classifier.train(train)
    return classifier.score(model, test).select(
        "data_source", "auction_url", "label", "prediction", "probability_sold"
    )
