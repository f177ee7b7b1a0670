"""Leaderboards and summaries over scored results.

Each report reads the result table lazily.  "Latest quarter" is a one-row
aggregate joined back with a semi-join, so it stays in the plan instead of
being fetched to the driver.  Top-k reports become TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_quarter_rows(results: DataFrame) -> DataFrame:
    """Result rows of the greatest quarter label (labels sort in time order)."""
    latest = results.agg(F.max("quarter").alias("quarter"))
    return results.join(F.broadcast(latest), "quarter", "left_semi")


def _positioned(df: DataFrame, order, n: int) -> DataFrame:
    """First n rows by `order`, numbered 1..n in that order."""
    top = df.orderBy(*order).limit(n)
    # The window sees at most n rows, so one partition is fine here.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_models(results: DataFrame, n: int = 10) -> DataFrame:
    latest = latest_quarter_rows(results)
    return _positioned(latest, [F.desc("MII_Index"), F.asc("model")], n).select(
        "position", "model", "MII_Index", "MII_Score", "views_numeric", "bids_numeric",
        "Quarter_Rank",
    )


def top_gainers(results: DataFrame, n: int = 5) -> DataFrame:
    latest = latest_quarter_rows(results).filter(F.col("MII_Momentum").isNotNull())
    order = [F.desc("MII_Momentum"), F.desc("MII_Index"), F.asc("model")]
    return _positioned(latest, order, n).select("position", "model", "MII_Momentum", "MII_Index")


def make_stats(results: DataFrame) -> DataFrame:
    """Unweighted mean index and model count per make in the latest quarter."""
    return (
        latest_quarter_rows(results)
        .filter(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.avg("MII_Index").alias("MII_Index"), F.count(F.lit(1)).alias("models"))
    )


def top_makes(results: DataFrame, n: int = 5) -> DataFrame:
    order = [F.desc("MII_Index"), F.asc("make")]
    return _positioned(make_stats(results), order, n).select("position", "make", "MII_Index", "models")


def result_summary(results: DataFrame) -> DataFrame:
    """Models, auctions, latest quarter and its mean index, in one row.

    The latest quarter's mean comes from a per-quarter aggregate (one row per
    quarter) joined on the latest label, so no row list reaches the driver.
    """
    overall = results.agg(
        F.count_distinct("model").alias("models"),
        F.sum("total_auctions").cast("bigint").alias("auctions"),
        F.max("quarter").alias("latest_quarter"),
    )
    per_quarter = results.groupBy("quarter").agg(F.avg("MII_Index").alias("latest_mean_index"))
    return overall.join(
        per_quarter, overall["latest_quarter"] == per_quarter["quarter"], "left"
    ).select("models", "auctions", "latest_quarter", "latest_mean_index")


def _clip_model(model, width: int, keep: int) -> F.Column:
    return F.when(F.char_length(model) > width, F.concat(F.substring(model, 1, keep), F.lit(".."))).otherwise(
        model
    )


def _na(c) -> F.Column:
    return F.coalesce(c, F.lit("N/A"))


def _one_decimal(c) -> F.Column:
    """Rounded half-up to one decimal, always showing that decimal."""
    return F.format_string("%.1f", F.round(c, 1))


def leaderboard_display(models: DataFrame, gainers: DataFrame) -> DataFrame:
    """Text columns for printing the two leaderboards."""
    m = models.select(
        F.lit("models").alias("board"),
        "position",
        _na(_clip_model(F.col("model"), 35, 33)).alias("model_text"),
        _na(_one_decimal(F.col("MII_Index"))).alias("index_text"),
        _na(F.format_number(F.col("views_numeric"), 0)).alias("views_text"),
        _na(F.format_number(F.col("bids_numeric"), 0)).alias("bids_text"),
        F.lit(None).cast("string").alias("momentum_text"),
    )
    g = gainers.select(
        F.lit("gainers").alias("board"),
        "position",
        _na(F.substring(F.col("model"), 1, 40)).alias("model_text"),
        _na(_one_decimal(F.col("MII_Index"))).alias("index_text"),
        F.lit(None).cast("string").alias("views_text"),
        F.lit(None).cast("string").alias("bids_text"),
        _na(F.format_string("%+.1f", F.round(F.col("MII_Momentum"), 1))).alias("momentum_text"),
    )
    return m.unionByName(g)


def quarter_leaders(results: DataFrame) -> DataFrame:
    return results.filter(F.col("Quarter_Rank") == 1).select(
        "quarter", "model", "MII_Score", "MII_Index", "MII_Momentum", "total_auctions"
    )


def model_trajectory(results: DataFrame) -> DataFrame:
    """Per model: first and last quarter, presence, best rank and latest index."""
    by_quarter = F.struct("quarter", "MII_Index")
    best = F.struct("Quarter_Rank", "quarter")
    return results.groupBy("model").agg(
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
        F.count(F.lit(1)).alias("quarters"),
        F.min(best).alias("_best"),
        F.max(by_quarter).alias("_last"),
        F.sum("total_auctions").cast("bigint").alias("auctions"),
    ).select(
        "model", "first_quarter", "last_quarter", "quarters",
        F.col("_best.Quarter_Rank").alias("best_rank"),
        F.col("_best.quarter").alias("best_quarter"),
        F.col("_last.MII_Index").alias("last_index"),
        "auctions",
    )


def make_quarter_index(results: DataFrame) -> DataFrame:
    return (
        results.filter(F.col("make").isNotNull())
        .groupBy("make", "quarter")
        .agg(
            F.avg("MII_Index").alias("mean_index"),
            F.count(F.lit(1)).alias("models"),
            F.sum("total_auctions").cast("bigint").alias("auctions"),
        )
    )
