"""The market index on a dozen hand-made listings.

Covers a tie, a quarter with one model, a model that skips a quarter and
missing values, in both quarter modes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auctionlens.operators.cleaning import clean_listings, union_sources
from auctionlens.operators.scoring import market_index, scored_panel

AS_OF = dt.datetime(2025, 6, 30)

BAT = [
    # seq, url, model, year, views, bids, comments, sale_amount, sale_date
    (0, "u0", "Alpha", "1990", "100 views", "10", "5", "USD $10,000", "1/5/24"),
    (1, "u1", "Beta", "2004.0", "200", "20", "1", "$20,000", "2/5/24"),
    (2, "u2", "Gamma", None, "N/A", "", "nan", None, "3/5/24"),
    (3, "u3", "Alpha", "1990", "100 views", "10", "5", "USD $10,000", "7/5/24"),
    (4, "u4", "Delta", "1985", "50", "5", "2", "$5,000", "4/5/24"),
    (5, "u5", "  ", "1990", "1", "1", "1", "$1", "1/5/24"),
    (6, "u6", "Epsilon", "1970", "75", "7", "3", "$7,500", "10/5/24"),
]
CNB = [
    # seq, url, model, year, views, bids, comments, sale_amount, sale_date, scraped_date
    (0, "c0", "Beta", "2004", "200", "20", "1", "$20,000", "2/6/24", None),
    (1, "c1", "Alpha", None, "300", "30", "9", "$30,000", "5/6/24", "2024-05-07 10:00:00"),
    (2, "c2", "Zeta", "1899", "10", "1", "0", "$1,000", "8/1/24", "2024-08-02 10:00:00"),
    (3, "c3", "Eta", "2001", "20", "2", "0", "$2,000", "12/1/24", "2025-01-02 10:00:00"),
    (4, "c4", "nan", "2001", "20", "2", "0", "$2,000", "12/1/24", None),
]


@pytest.fixture(scope="module")
def tables(spark):
    bat = spark.createDataFrame(
        BAT, "seq bigint, auction_url string, model string, year string, views string, bids string, "
             "comments string, sale_amount string, sale_date string",
    )
    cnb = spark.createDataFrame(
        CNB, "seq bigint, auction_url string, model string, year string, views string, bids string, "
             "comments string, sale_amount string, sale_date string, scraped_date string",
    )
    rules = spark.createDataFrame(
        [(1, "keyword", 1, "alp", 100000), (2, "keyword", 2, "alpha", 900000), (3, "floor", 1, "beta", 20000)],
        "rule_id bigint, kind string, priority int, keyword string, mentions bigint",
    )
    return bat, cnb, rules


def results(tables, compat=False):
    bat, cnb, rules = tables
    clean = clean_listings(union_sources([("BAT", bat), ("CNB", cnb)]), AS_OF, compat)
    return {(r["model"], r["quarter"]): r for r in market_index(scored_panel(clean, rules), AS_OF).collect()}


def test_golden_index(tables):
    r = results(tables)
    assert set(q for _, q in r) == {"2024Q1", "2024Q2", "2024Q3", "2024Q4", "2025Q1"}
    # Blank and 'nan' models are dropped; 'Beta' rows from both sources share a quarter.
    assert ("nan", "2024Q4") not in r and ("Beta", "2024Q1") in r
    beta = r[("Beta", "2024Q1")]
    assert beta["total_auctions"] == 2 and beta["year"] == 2004 and beta["instagram_mentions"] == 20000
    # The first matching keyword in priority order wins, even if a later one is larger.
    assert r[("Alpha", "2024Q1")]["instagram_mentions"] == 30000
    # Missing counts are zeros in the means; a missing year gives age 0.
    gamma = r[("Gamma", "2024Q1")]
    assert gamma["views_numeric"] == 0.0 and gamma["year"] is None and gamma["car_age"] == 0
    # One-row quarters: every z-score is 0 and the index is 50.
    eta = r[("Eta", "2025Q1")]
    assert eta["MII_Index"] == 50.0 and eta["z_views_numeric"] == 0.0 and eta["Quarter_Rank"] == 1
    # A year of 1899 is rejected, and the model text has no year word.
    assert r[("Zeta", "2024Q3")]["year"] is None
    # Momentum spans the model's gap (2024Q1 -> 2024Q2 for Alpha, observed in both).
    a1, a2 = r[("Alpha", "2024Q1")], r[("Alpha", "2024Q2")]
    assert a2["MII_Momentum"] == pytest.approx(a2["MII_Index"] - a1["MII_Index"])
    assert a1["MII_Momentum"] is None
    for row in r.values():
        assert 0.0 <= row["MII_Index"] <= 100.0


def test_ties_share_rank(tables, spark):
    bat, cnb, rules = tables
    twin = bat.filter(F.col("seq") == 0).union(
        bat.filter(F.col("seq") == 0).withColumn("model", F.lit("Alpha2")).withColumn("auction_url", F.lit("x"))
    )
    clean = clean_listings(union_sources([("BAT", twin)]), AS_OF)
    flat = spark.createDataFrame([], rules.schema)
    rows = market_index(scored_panel(clean, flat), AS_OF).collect()
    assert sorted(r["Quarter_Rank"] for r in rows) == [1, 1]
    assert all(r["MII_Index"] == 50.0 for r in rows)


def test_compat_quarters(tables):
    r = results(tables, compat=True)
    # Site A rows have no collection time: they all fall in 'NaT', which sorts last.
    assert any(q == "NaT" for _, q in r)
    assert max(q for _, q in r) == "NaT"


def test_weights_scores_and_momentum_by_hand(spark):
    """In each quarter one metric is 1, 2 and 3 for models A, B and C (z-scores -1, 0 and 1), all
    others are equal (0).  In the last, views rise while bids fall: A has (-3 + 4) / 17."""
    weights = {"views_numeric": 3, "bids_numeric": 4, "sale_amount_numeric": 3.5, "comments_numeric": 1.5,
               "total_auctions": 2, "instagram_mentions": 2, "car_age": 1}
    same = dict.fromkeys(weights, 5)
    rows = [{**same, metric: i + 1, "model": model, "quarter": f"201{number}Q1"}
            for number, metric in enumerate(weights) for i, model in enumerate("ABC")]
    rows += [{**same, "views_numeric": i + 1, "bids_numeric": 30 - 10 * i, "model": model, "quarter": "2020Q1"} for i, model in enumerate("ABC")]
    panel = spark.createDataFrame(rows).withColumns({"year": F.lit(2000), "make": F.lit("made up")})
    got = {(r["quarter"], r["model"]): r for r in market_index(panel, AS_OF).collect()}
    for number, (metric, weight) in enumerate(weights.items()):
        a, b, c = (got[f"201{number}Q1", model] for model in "ABC")
        assert [x[f"z_{metric}"] for x in (a, b, c)] == pytest.approx([-1, 0, 1])
        assert [x["MII_Score"] for x in (a, b, c)] == pytest.approx([-weight / 17, 0, weight / 17])
        assert [x["MII_Index"] for x in (a, b, c)] == pytest.approx([0, 50, 100])
        assert [x["Quarter_Rank"] for x in (a, b, c)] == [3, 2, 1]
    last = [got["2020Q1", model] for model in "ABC"]
    assert [x["MII_Score"] for x in last] == pytest.approx([1 / 17, 0, -1 / 17])
    assert [x["MII_Momentum"] for x in last] == pytest.approx([100, 0, -100])
