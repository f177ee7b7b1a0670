"""Collection runs and rescoring on the small stored tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from auctionlens.operators import ingest
from auctionlens.operators.cleaning import clean_listings, union_sources
from auctionlens.operators.history import keep_first, keep_last
from auctionlens.operators.scoring import market_index, rescore, scored_panel
from auctionlens.plans.scoring import AS_OF
from auctionlens.plans.scoring_sql import MARKET_INDEX_SQL
from auctionlens.sources.tables import Tables


def test_second_run_adds_nothing(spark, small):
    t = Tables(spark, small)
    new_rows, merged = ingest.ingest_cnb(t.cnb_listings, t.sitemaps, t.index_pages, t.listing_pages)
    merged = merged.cache()
    again_new, again = ingest.ingest_cnb(merged, t.sitemaps, t.index_pages, t.listing_pages)
    assert again_new.count() == 0
    assert again.count() == merged.count()
    assert merged.select("auction_url").distinct().count() == merged.count()
    merged.unpersist()


def test_site_a_keeps_latest_row(spark, small):
    t = Tables(spark, small)
    new_rows, merged = ingest.ingest_bat(t.bat_listings, t.index_pages, t.listing_pages)
    n_new = new_rows.select("auction_url").distinct().count()
    assert merged.count() == keep_last(t.bat_listings).count() + n_new
    # Appended rows get order keys after every stored one.
    top = t.bat_listings.agg(F.max("seq")).first()[0]
    assert merged.filter(F.col("seq") > top).count() == n_new


def test_outcomes_partition_pages(spark, small):
    t = Tables(spark, small)
    counts = ingest.outcome_counts(
        ingest.page_outcomes(t.listing_pages, t.bat_listings, t.cnb_listings), ["source"]
    ).collect()
    for r in counts:
        assert r["pages"] == r["failed"] + r["in_progress"] + r["insufficient"] + r["seen"] + r["accepted"]
    assert sum(r["pages"] for r in counts) == t.listing_pages.count()


def test_rescore_equals_full(spark, small):
    t = Tables(spark, small)
    cut = 200
    old_bat, new_bat = t.bat_listings.filter(F.col("seq") < cut), t.bat_listings.filter(F.col("seq") >= cut)
    old_cnb, new_cnb = t.cnb_listings.filter(F.col("seq") < cut), t.cnb_listings.filter(F.col("seq") >= cut)

    def clean(b, c):
        return clean_listings(union_sources([("BAT", b), ("CNB", c)]), AS_OF)

    stored = market_index(scored_panel(clean(old_bat, old_cnb), t.social_rules), AS_OF).cache()
    updated = rescore(stored, clean(t.bat_listings, t.cnb_listings), clean(new_bat, new_cnb), t.social_rules, AS_OF)
    full = market_index(scored_panel(clean(t.bat_listings, t.cnb_listings), t.social_rules), AS_OF)
    cols = ["model", "quarter", "Quarter_Rank", "total_auctions"]
    rounded = [F.round(c, 9).alias(c) for c in ["MII_Index", "MII_Score", "MII_Momentum"]]
    a = updated.select(*cols, *rounded)
    b = full.select(*cols, *rounded)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stored.unpersist()


def test_dedup_rules(spark):
    df = spark.createDataFrame([(1, "u", "a"), (2, "u", "b"), (3, None, "c"), (4, None, "d")],
                               "seq bigint, auction_url string, v string")
    assert sorted(r.v for r in keep_first(df).collect()) == ["a", "c"]
    assert sorted(r.v for r in keep_last(df).collect()) == ["b", "d"]
