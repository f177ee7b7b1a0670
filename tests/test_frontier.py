"""Positions of a frontier, capped runs over it, and histories that gained a column."""

import pytest
from pyspark.sql import functions as F

from auctionlens.operators.discovery import indexed_auction_urls
from auctionlens.operators.history import passing_rows, validate_listings
from auctionlens.operators.ingest import numbered_frontier
from auctionlens.plans.scoring import AS_OF
from auctionlens.sources.store import read_history
from auctionlens.sources.tables import CNB_SCHEMA


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_consecutive(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200_000).select((F.col("id") * 3).alias("seq"), F.concat(F.lit("u"), "id").alias("url"))
        wrong = numbered_frontier(rows.orderBy(F.rand(1)), "seq", 7).where("position <> seq / 3").count()
        assert wrong == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_history_keeps_columns_it_gained(spark, tmp_path):
    spark.createDataFrame([(1, "u", "red")], "seq long, auction_url string, paint string").write.parquet(f"{tmp_path}/h")
    row = read_history(spark, f"{tmp_path}/h", CNB_SCHEMA).first()
    assert (row.auction_url, row.paint, row.model) == ("u", "red", None)


def test_fetches_of_an_index_are_not_paired(spark):
    index = "<sitemapindex><sitemap><loc>https://b/sitemaps/auctions-1.xml</loc></sitemap></sitemapindex>"
    child = "<urlset><url><loc>https://b/auctions/x</loc></url></urlset>"
    fetches = [(i, "https://b/sitemap_index.xml", index) for i in range(50)]
    fetches += [(i, "https://b/sitemaps/auctions-1.xml", child) for i in range(50, 100)]
    found = indexed_auction_urls(spark.createDataFrame(fetches, "seq long, url string, xml string"))
    assert [r.auction_url for r in found.collect()] == ["https://b/auctions/x"]


def test_quarantine_and_clean_rows_make_up_the_history(spark, odd):
    rows = spark.read.parquet(f"{odd}/cnb_listings.parquet")
    bad = validate_listings("cnb", rows, AS_OF)
    good = passing_rows(rows, bad)
    assert bad.count() > 0 and good.count() + bad.count() == rows.count()
    assert validate_listings("cnb", good, AS_OF).count() == 0
