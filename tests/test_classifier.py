"""The sale-outcome model on held-out listings."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from auctionlens.operators import classifier
from auctionlens.plans import modeling


def test_held_out_predictions(spark, data_root):
    # The smallest tables hold too few listings for a held-out measure.
    pred = modeling.sale_outcome_classifier(spark, f"{data_root}/sf0.01").cache()
    stats = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("sold_share"),
        F.min("probability_sold").alias("lo"),
        F.max("probability_sold").alias("hi"),
    ).first()
    assert stats["n"] > 0
    assert 0.0 <= stats["lo"] <= stats["hi"] <= 1.0
    base = max(stats["sold_share"], 1 - stats["sold_share"])
    # At least as good as always guessing the majority outcome, within noise.
    assert stats["accuracy"] >= base - 0.05
    pred.unpersist()


def test_model_learns_from_bids(spark):
    """Listings made up so that those with many bids sell, in a session that has observed a query."""
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    rows = [(f"u{i}", str(i % 30), "100", "5", "10", "1990", "Opel", "sold" if i % 30 > 12 else "high bid") for i in range(600)]
    listings = spark.createDataFrame(rows, "auction_url string, bids string, views string, comments string, watchers string, year string, make string, sale_type string")
    labelled = classifier.features(listings)
    train, test = (labelled.where(f"substring(auction_url, 2) % 4 {op} 0") for op in ("<>", "="))
    scored = classifier.score(classifier.train(train), test)
    chance = {r.bids_n: r.probability_sold for r in scored.collect()}
    assert chance[28.0] > 0.75 > 0.25 > chance[0.0]
    assert scored.where("prediction = label").count() > 0.85 * scored.count()
