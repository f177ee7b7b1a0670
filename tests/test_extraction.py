"""Pages rendered from known field values extract back to those values.

All pages, URLs and values here are made up for the test.
"""

import datetime as dt

import pytest

from auctionlens.operators import extraction

SITE_A = "https://www.lotgarage.example/listing/"
SITE_B = "https://www.bidcar.example/auctions/"


def bat_page(title, amount, sold, date, comments, views, watchers, end_date, ends, bids, seller, labels):
    items = "".join(
        f'<div class="group-item"><strong class="group-title-label">{k}</strong> {v}</div>\n' for k, v in labels
    )
    head = "Sold for" if sold else "Bid to"
    return (
        "<!doctype html><html><head><title>x</title><script>var s='<h1 class=\"listing-title\">no</h1>';</script>"
        "<style>.a{}</style></head><body>"
        f'<h1 class="listing-title">{title}</h1>\n'
        f'<span class="info-value noborder-tiny">{head} <strong>{amount}</strong> <span class="date">on {date}</span></span>\n'
        f'<a href="#c"><span><span class="info-value">{comments}</span></span></a>\n'
        f'<div id="listing-actions-stats"><div><span>{views}</span></div><div><span>{watchers}</span></div></div>\n'
        '<table id="listing-bid"><tbody><tr><td>Winning bid</td></tr>'
        f'<tr><td class="listing-stats-value"><span data-ends="{ends}">{end_date}</span></td></tr>'
        f'<tr><td class="listing-stats-value number-bids-value">{bids}</td></tr></tbody></table>\n'
        f'<div class="item additional">Private Party or Dealer: {seller}</div>\n'
        f'<div class="group-item-wrap">\n{items}</div>\n<!-- <h1>comment</h1> --></body></html>'
    )


def pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, source string, url string, html string, fetched_at timestamp, error string"
    )


T0 = dt.datetime(2024, 3, 5, 10, 11, 12)


def test_site_a_round_trip(spark):
    labels = [("Make", "Porsche"), ("Model", "Porsche 911 &amp; Co"), ("Lot", "#7"), ("Lot", "#8"), ("Engine", "")]
    html = bat_page("1990 Porsche 911", "USD $52,500", True, "3/4/24", "61", "12,345 views", "890 watchers",
                    "March 4, 2024", "1709510400", "28", "Dealer", labels)
    unfinished = html.replace("info-value noborder-tiny", "info-value")
    rows = [
        (1, "bat", SITE_A + "1990-porsche-911-1/", html, T0, None),
        (2, "bat", SITE_A + "x-2", unfinished, T0, None),
        (3, "bat", SITE_A + "x-3", None, T0, "net::ERR_NAME_NOT_RESOLVED " + "x" * 200),
    ]
    out = {r["seq"]: r for r in extraction.extract_bat(pages_df(spark, rows)).collect()}
    r = out[1]
    assert (r["title"], r["sale_amount"], r["sale_type"], r["sale_date"]) == (
        "1990 Porsche 911", "USD $52,500", "sold", "3/4/24")
    assert (r["comments"], r["views"], r["watchers"], r["bids"]) == ("61", "12,345 views", "890 watchers", "28")
    assert (r["end_date"], r["end_timestamp"], r["seller_type"]) == ("March 4, 2024", "1709510400", "Dealer")
    assert r["make"] == "Porsche" and r["model"] == "Porsche 911 & Co"
    assert r["attributes"] == {"lot": "#8"} and r["error"] is None
    assert out[2]["error"] == "timeout" and out[2]["title"] is None
    assert len(out[3]["error"]) == 100


def test_site_a_labels_pivot(spark):
    labels = [("Model", "Tesla Model S"), ("Color", "Red"), ("Color", "")]
    html = bat_page("T", "$1", False, "1/1/24", "1", "1", "1", "x", "1", "1", "Private Party", labels)
    rows = extraction.bat_attributes(pages_df(spark, [(1, "bat", SITE_A + "t", html, T0, None)])).collect()
    got = {r["label"]: r["value"] for r in rows}
    # The label text is removed wherever it occurs in the value.
    assert got == {"model": "Tesla  S", "color": "Red"}


@pytest.mark.parametrize("entries, mark", [(extraction.site_a_label_entries, "group-title-label"), (extraction.site_b_fact_entries, "<dl")])
def test_labels_and_facts_are_searched_once(spark, entries, mark):
    pages = spark.createDataFrame([("",)], "doc string")
    plan = pages.select(entries(pages["doc"]).alias("found"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(mark) == 1


def test_site_b_round_trip(spark):
    html = (
        '<html><body><h1>1974 BMW 2002 tii <button>Save</button></h1>'
        '<span class="value">Sold for <span class="bid-value">$98,000</span></span>'
        '<span class="time-ended">7/8/24</span><span class="comments-count">1,204</span>'
        '<ul><li class="num-bids">Bids 31</li><li><span class="views">8,702</span></li><li class="seller">user_1</li></ul>'
        '<dl><dt>Make</dt><dd></dd><dt>Model</dt><dd>2002</dd><dt>Model</dt><dd>Other</dd>'
        '<dt>VIN</dt><dd>WBA1</dd><dt>Mileage</dt><dd>1</dd><dt>Mileage</dt><dd>8,733 Miles  Shown</dd>'
        '<dt>Body Style</dt><dd>Coupe SAVE</dd><dt></dt><dd>x</dd></dl></body></html>'
    )
    rows = [(5, "cnb", SITE_B + "3mz/1974-bmw-2002-tii", html, T0, None)]
    r = extraction.extract_cnb(pages_df(spark, rows)).first()
    assert r["model"] == "1974 BMW 2002 tii"
    assert r["make"] == "BMW"  # filled from the model words
    assert (r["sale_amount"], r["sale_type"], r["sale_date"]) == ("$98,000", "sold", "7/8/24")
    assert (r["bids"], r["comments"], r["views"], r["seller"]) == ("31", "1", "8702", "user_1")
    assert (r["vin"], r["mileage"], r["body_style"]) == ("WBA1", "8,733 Miles Shown", "Coupe")
    # The URL rules come first, and '-2002-' in the slug passes for a year.
    assert r["year"] == "2002" and r["scraped_date"] == "2024-03-05 10:11:12"
    facts = {f["key"]: f["value"] for f in extraction.cnb_facts(pages_df(spark, rows)).collect()}
    assert facts["model"] == "2002" and "make" not in facts


def test_site_a_older_layout(spark):
    html = (
        "<html><body><h1>1967 MG Midget</h1>"
        '<div class="current-bid">Ended</div><div class="final-bid">$83,500</div>'
        '<div class="stats-list">60 comments , bids 388 watchers</div>'
        '<div data-views="1,570"></div><div class="location">Silver Lake, PA</div>'
        '<div class="time-ended">11/15/23</div><div class="sale-status">No Reserve</div>'
        '<div class="seller-type">Private party</div><div class="category-tag">Trucks</div></body></html>'
    )
    origins = spark.createDataFrame([("midget", "UK")], "make string, origin string")
    rows = [(1, "bat_legacy", SITE_A + "1967-mg-midget-1/", html, T0, None)]
    r = extraction.extract_bat_legacy(pages_df(spark, rows), origins).first()
    assert (r["model"], r["year"], r["make"], r["origin"], r["era"]) == ("1967 MG Midget", "1967", "Midget", "UK", "Classic")
    assert (r["sale_amount"], r["comments"], r["watchers"], r["views"]) == ("$83,500", "60", "388", "1570")
    assert r["bids"] is None  # a lone comma is no count
    assert (r["sale_type"], r["seller_type"], r["category"], r["location"]) == (
        "reserve not met", "Private", "Trucks", "Silver Lake, PA")
    assert r["sale_date"] == r["end_date"] == "11/15/23"


@pytest.mark.parametrize("url,title,year", [
    (SITE_A + "1990-bmw-x-1/", None, 1990),
    (SITE_A + "bmw-2002-tii-4/", "x", 2002),
    (SITE_A + "bmw-x-4/", "Modified (1971) BMW", 1971),
    (SITE_A + "bmw-x-4/", "1899 BMW", None),
])
def test_site_a_year_rules(spark, url, title, year):
    df = spark.createDataFrame([(url, title)], "u string, t string")
    from pyspark.sql import functions as F

    assert df.select(extraction.site_a_year(F.col("u"), F.col("t"))).first()[0] == year
