"""The watchlist on auctions made up so that bids tell whether they sell."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from auctionlens.operators.watchlist import watchlist

READINGS = "seq long, source string, auction_url string, title string, ends_at timestamp, read_at timestamp, bids long, views long, comments long, watchers long"
SITE = "https://a.example/listing"


def test_a_session_with_observed_queries_still_finds_chances(spark):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "bat", f"{SITE}/1990-opel-manta-{i}", None, start, start, i % 2 * 9, 10, None, None) for i in range(40)]
    stored = [(row[2], "sold" if row[6] else "high bid", 9_000.0) for row in rows[:30]]
    listings = spark.createDataFrame(stored, "auction_url string, sale_type string, price double")
    found = watchlist(spark.createDataFrame(rows, READINGS), listings).collect()
    assert len(found) == 10 and all((r.sell_chance > 0.5) == (int(r.auction_url.rsplit("-", 1)[1]) % 2 == 1) for r in found)


def test_tasks_get_numbers_instead_of_subqueries(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "bat", f"{SITE}/1990-opel-manta-{i}", None, start, start, i % 2 * 9, 10, None, None) for i in range(40)]
    for sold_until in (15, 30):
        stored = [(row[2], "sold" if row[0] < sold_until else "high bid", 9_000.0) for row in rows[:30]]
        found = watchlist(spark.createDataFrame(rows, READINGS), spark.createDataFrame(stored, "auction_url string, sale_type string, price double"))
        assert "subquery" not in found._jdf.queryExecution().toString().lower()


def test_chances_and_prices_are_learned(spark):
    pick, start = random.Random(7), dt.datetime(2024, 1, 1)
    readings, stored, sold = [], [], {}
    for i in range(600):
        url = f"{SITE}/{1980 + i % 20}-{'opel-kadett' if i % 2 else 'opel-manta'}-{i}/"
        sold[url] = pick.random() < 0.6
        bids = pick.randint(8, 20) if sold[url] else pick.randint(0, 10)
        readings.append((i, "bat", url, "1990 Citro&euml;n &amp;lt; Kadett", start, start, bids, 10, None, None))
        if i < 400:
            stored.append((url, "sold" if sold[url] else "high bid", (10_000.0 if i % 2 else 90_000.0) * pick.uniform(0.9, 1.1)))
    # A later reading without title or end, a car that never sold, and an auction without any counter.
    readings += [(900, "bat", readings[-1][2], None, None, start + dt.timedelta(hours=1), 3, None, None, None), (901, "bat", f"{SITE}/1990-fiat-panda-1", None, None, start, None, None, None, None)]
    listings = spark.createDataFrame(stored, "auction_url string, sale_type string, price double")
    table = spark.createDataFrame(readings, READINGS)
    found = {r.auction_url: r for r in watchlist(table, listings).collect()}
    assert found.keys() == {r[2] for r in readings} - {row[0] for row in stored}
    assert all(0 <= r.sell_chance <= 1 and r.expected_price > 0 for r in found.values())
    assert found[readings[599][2]].title == "1990 Citroën &lt; Kadett" and found[readings[599][2]].ends_at == start
    yes, no = ([r.sell_chance for url, r in found.items() if sold.get(url) is outcome] for outcome in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) > 0.85 * len(yes) * len(no)
    assert all((r.expected_price < 12_000) == ("kadett" in url) for url, r in found.items() if "opel" in url)
    untaught = watchlist(table, listings.limit(0)).collect()
    assert len(untaught) == 601 and {(r.sell_chance, round(r.expected_price)) for r in untaught} == {(0.5, 10_000)}
