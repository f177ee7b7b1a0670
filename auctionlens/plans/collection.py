"""Discovery, extraction and history jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.operators import catalog, discovery, enrichment, extraction, history
from auctionlens.plans.scoring import AS_OF
from auctionlens.sources.tables import Tables
from auctionlens.sources.workspace import fresh_folder


def sitemap_urls(spark: SparkSession, base: str) -> DataFrame:
    return discovery.sitemap_locs(Tables(spark, base).sitemaps)


def sitemap_index_urls(spark: SparkSession, base: str) -> DataFrame:
    return discovery.sitemap_index_urls(Tables(spark, base).sitemaps)


def result_tile_urls(spark: SparkSession, base: str) -> DataFrame:
    return discovery.result_tile_urls(Tables(spark, base).index_pages)


def anchor_urls(spark: SparkSession, base: str) -> DataFrame:
    return discovery.anchor_urls(Tables(spark, base).index_pages)


def site_b_candidates(t: Tables) -> DataFrame:
    return discovery.discovery_fallback(
        discovery.indexed_auction_urls(t.sitemaps), discovery.anchor_urls(t.index_pages)
    )


def discovery_fallback(spark: SparkSession, base: str) -> DataFrame:
    return site_b_candidates(Tables(spark, base))


def new_urls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discovery.new_sitemap_urls(t.sitemaps, t.bat_listings)


def frontier_bat(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    tiles = discovery.unseen(discovery.result_tile_urls(t.index_pages), t.bat_listings)
    return discovery.first_occurrence(tiles)


def frontier_bat_legacy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    site_docs = t.sitemaps.filter(F.col("url").startswith(discovery.SITE_A_BASE))
    fresh = discovery.new_sitemap_urls(site_docs, t.bat_listings).withColumnRenamed("loc", "auction_url")
    return discovery.first_occurrence(fresh)


def frontier_cnb(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discovery.unseen(site_b_candidates(t), t.cnb_listings)


def approx_frontier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discovery.approx_unseen(site_b_candidates(t), t.cnb_listings)


def retry_frontier(spark: SparkSession, base: str) -> DataFrame:
    return discovery.retry_frontier(Tables(spark, base).bat_listings)


def seen_urls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discovery.seen_urls([("bat", t.bat_listings), ("cnb", t.cnb_listings)])


def extract_bat(spark: SparkSession, base: str) -> DataFrame:
    return extraction.extract_bat(Tables(spark, base).listing_pages).select(*extraction.BAT_RECORD_COLUMNS)


def extract_bat_legacy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return extraction.extract_bat_legacy(t.listing_pages, t.make_origins)


def extract_cnb(spark: SparkSession, base: str) -> DataFrame:
    return extraction.extract_cnb(Tables(spark, base).listing_pages).drop(
        "engine", "drivetrain", "transmission"
    )


def bat_attributes(spark: SparkSession, base: str) -> DataFrame:
    return extraction.bat_attributes(Tables(spark, base).listing_pages)


def cnb_facts(spark: SparkSession, base: str) -> DataFrame:
    return extraction.cnb_facts(Tables(spark, base).listing_pages)


def fetch_errors(spark: SparkSession, base: str) -> DataFrame:
    return extraction.fetch_errors(Tables(spark, base).listing_pages)


def year_coverage(spark: SparkSession, base: str) -> DataFrame:
    return extraction.year_coverage(extraction.extract_bat(Tables(spark, base).listing_pages))


def history_dedup_first(spark: SparkSession, base: str) -> DataFrame:
    return history.keep_first(Tables(spark, base).cnb_listings.select("auction_url", "seq", "bids", "scraped_date"))


def history_dedup_last(spark: SparkSession, base: str) -> DataFrame:
    return history.keep_last(Tables(spark, base).bat_listings.select("auction_url", "seq", "bids", "views", "error"))


def store_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return history.store_profile("bat", t.bat_listings, "last", True).unionByName(
        history.store_profile("cnb", t.cnb_listings, "first", False)
    )


def validate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Write each history's quarantined and clean rows; return the quarantined ones."""
    t, root = Tables(spark, base), fresh_folder(spark, "validated")
    for store, rows in [("bat", t.bat_listings), ("cnb", t.cnb_listings)]:
        history.validate_listings(store, rows, AS_OF).write.parquet(f"{root}/quarantined/store={store}")
        bad = spark.read.parquet(f"{root}/quarantined/store={store}")
        history.passing_rows(rows, bad).write.parquet(f"{root}/clean/{store}")
    return spark.read.parquet(f"{root}/quarantined").select("store", "seq", "auction_url", "rule")


def enrich_bat_listings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return enrichment.enrich_bat_listings(t.bat_listings, t.make_origins)


def fill_cnb_makes(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.fill_cnb_makes(Tables(spark, base).cnb_listings)


def backfill_years(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.backfill_years(Tables(spark, base).bat_listings)


def relisted_vins(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.relisted_vins(history.keep_first(Tables(spark, base).cnb_listings))


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.late_rows(Tables(spark, base).cnb_listings)


def page_fact_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog.fact_catalog(Tables(spark, base).listing_pages)
