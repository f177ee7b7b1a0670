"""Scoring jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.operators import analytics, reports, scoring
from auctionlens.operators.cleaning import CLEAN_COLUMNS, clean_listings, union_sources
from auctionlens.sources.tables import Tables
from auctionlens.sources.workspace import materialize

# The instant the stored histories are scored at: the end of their range.
AS_OF = dt.datetime(2025, 6, 30, 0, 0, 0)

UNION_COLUMNS = [
    "data_source", "seq", "auction_url", "model", "make", "year", "views", "bids", "comments",
    "sale_amount", "sale_date", "scraped_date",
]


def stored_union(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return union_sources([("BAT", t.bat_listings), ("CNB", t.cnb_listings)])


def cleaned(spark: SparkSession, base: str, compat: bool = False) -> DataFrame:
    return clean_listings(stored_union(spark, base), AS_OF, compat)


def scored(spark: SparkSession, base: str, compat: bool = False, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The full market index over both stored histories."""
    clean = cleaned(spark, base, compat)
    return score_clean(clean, Tables(spark, base).social_rules, as_of)


def score_clean(clean: DataFrame, rules: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Score cleaned listings.  The panel is written once to the checkpoint
    folder, since the per-quarter statistics, the index range and the rank
    buckets each read it."""
    return scoring.market_index(materialize(scoring.scored_panel(clean, rules)), as_of)


def scored_results(spark: SparkSession, base: str) -> DataFrame:
    """The market index written once to the checkpoint folder, for reports
    that read it more than once (latest quarter and its rows)."""
    return materialize(scored(spark, base))


def union_sources_table(spark: SparkSession, base: str) -> DataFrame:
    return stored_union(spark, base).select(*UNION_COLUMNS)


def clean_listings_table(spark: SparkSession, base: str) -> DataFrame:
    return cleaned(spark, base).select(*CLEAN_COLUMNS)


def social_estimates_table(spark: SparkSession, base: str) -> DataFrame:
    return scoring.social_estimates(cleaned(spark, base), Tables(spark, base).social_rules)


def model_quarter_panel_table(spark: SparkSession, base: str) -> DataFrame:
    return scoring.scored_panel(cleaned(spark, base), Tables(spark, base).social_rules)


def market_index_table(spark: SparkSession, base: str) -> DataFrame:
    return scored(spark, base)


def market_index_compat_table(spark: SparkSession, base: str) -> DataFrame:
    return scored(spark, base, compat=True).select(
        "model", "quarter", "total_auctions", "year", "car_age", "instagram_mentions", "make",
        "MII_Score", "MII_Index", "Quarter_Rank", "MII_Momentum",
    )


def latest_quarter_results_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_quarter_rows(scored_results(spark, base)).select(
        "model", "quarter", "MII_Index", "Quarter_Rank", "MII_Momentum", "make"
    )


def top_models_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_models(scored_results(spark, base))


def top_gainers_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_gainers(scored_results(spark, base))


def make_stats_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.make_stats(scored_results(spark, base))


def top_makes_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_makes(scored_results(spark, base))


def result_summary_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.result_summary(scored_results(spark, base))


def leaderboard_display_table(spark: SparkSession, base: str) -> DataFrame:
    results = scored_results(spark, base)
    return reports.leaderboard_display(reports.top_models(results), reports.top_gainers(results))


def quarter_leaders_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.quarter_leaders(scored(spark, base))


def model_trajectory_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.model_trajectory(scored(spark, base))


def make_quarter_index_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.make_quarter_index(scored(spark, base))


def source_counts_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.source_counts(stored_union(spark, base))


def clean_profile_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.clean_profile(cleaned(spark, base))


def sell_through_by_quarter_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sell_through_by_quarter(cleaned(spark, base))


def era_price_trend_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.era_price_trend(cleaned(spark, base))


def origin_share_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.origin_share(cleaned(spark, base), Tables(spark, base).make_origins)


def seller_mix_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.seller_mix(cleaned(spark, base))


def median_price_by_model_quarter_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.median_price_by_model_quarter(cleaned(spark, base))


def approx_models_per_quarter_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_models_per_quarter(cleaned(spark, base))


def approx_price_quantiles_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_price_quantiles(cleaned(spark, base))


def model_variants_table(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return analytics.model_variants([t.bat_listings, t.cnb_listings])


def bids_per_view_by_make_quarter_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bids_per_view_by_make_quarter(cleaned(spark, base))


def dealer_premium_by_make_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.dealer_premium_by_make(cleaned(spark, base))


def price_momentum_by_model_table(spark: SparkSession, base: str) -> DataFrame:
    return analytics.price_momentum_by_model(cleaned(spark, base))
