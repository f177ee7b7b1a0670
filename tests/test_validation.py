"""Quarantine rules on hand-made stored rows, one per rule and order case."""

import datetime as dt

from auctionlens.operators.history import validate_listings

AS_OF = dt.datetime(2025, 6, 30)


def test_first_failed_rule_is_named(spark):
    rows = [
        # seq, url, model, year, views, bids, comments, sale_date, error
        (1, "u1", "Alpha", "1990", "10", "1", "0", "1/2/24", None),
        (2, "u2", "Alpha", "1990", "10", "1", "0", "1/2/24", "timeout"),
        (3, "u3", "nan", "abc", "x", "1", "0", None, None),
        (4, "u4", "Beta", "2031", "10", "1", "0", "1/2/24", None),
        (5, "u5", "Beta", "2004.0", "10", "1", "0", "soon", None),
        (6, "u6", "Beta", "N/A", "many", "1", "0", "1/2/24", None),
        (7, "u7", "  Gamma ", "", "", None, "nan", "2024-01-02", "None"),
    ]
    df = spark.createDataFrame(
        rows, "seq bigint, auction_url string, model string, year string, views string, bids string, "
              "comments string, sale_date string, error string",
    )
    got = {r["seq"]: r["rule"] for r in validate_listings("bat", df, AS_OF).collect()}
    assert got == {2: "error_row", 3: "no_model", 4: "bad_year", 5: "no_date", 6: "bad_count"}
