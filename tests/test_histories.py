"""Bucketed, layered and digested histories, repairs, and what a collection run stores."""

import random
import re
import tempfile

from pyspark.sql import functions as F

from auctionlens.operators import extraction
from auctionlens.sources.digests import DigestedTable
from auctionlens.sources.store import LayeredVersions


def folder(name):
    return tempfile.mkdtemp(prefix=f"auctionlens-{name}-")


def year_of(url, title):
    """A listing's year by plain Python: from the URL, else from the title."""
    for text, patterns in ((url, [r"/listing/(\d{4})-", r"/listing/[^/]*?(\d{4})"]), (title or "", [r"^(\d{4})\s+", r"\((\d{4})\)", r"\b(\d{4})\b"])):
        for pattern in patterns:
            found = re.search(pattern, text)
            if found and 1900 <= int(found[1]) <= 2030:
                return found[1]
    return None


def test_every_layer_is_a_version(spark):
    first = spark.createDataFrame([("a", 1)], "url string, n int")
    layers = LayeredVersions(first, folder("layers") + "/runs", "run")
    assert layers.versions() == [0] and layers.read(0).count() == 1
    layers.write(spark.createDataFrame([("b", 2, 1), ("c", 3, 3), ("d", 4, 3)], "url string, n int, run int"))
    assert layers.versions() == [0, 1, 3]
    read = {version: sorted((r.url, r.run) for r in layers.read(version).collect()) for version in layers.versions()}
    assert read == {0: [("a", 0)], 1: [("a", 0), ("b", 1)], 3: [("a", 0), ("b", 1), ("c", 3), ("d", 3)]}


def test_changes_between_versions_match_plain_python(spark):
    pick = random.Random(1)
    values = [None, "", "a", "A"]
    older = {f"u{i}": (pick.choice(values), pick.choice(values)) for i in range(400)}
    newer = {url: row if i % 40 else (row[1], pick.choice(values)) for i, (url, row) in enumerate(older.items()) if i % 57}
    newer |= {f"new{i}": ("a", None) for i in range(5)}
    table = DigestedTable(spark, folder("digests"), "url", ["x", "y"])
    for stamp, rows in (("1", older), ("2", newer)):
        table.write(spark.createDataFrame([(url, *row, "other") for url, row in rows.items()], "url string, x string, y string, z string"), stamp)

    def changes(a, b):
        return {r.url: (r.change, r.changed_columns) for r in table.changes(a, b).collect()}

    want = {url: ("removed", None) for url in older.keys() - newer.keys()} | {url: ("added", None) for url in newer.keys() - older.keys()}
    for url in older.keys() & newer.keys():
        names = [name for name, a, b in zip("xy", older[url], newer[url]) if a != b]
        if names:
            want[url] = ("changed", ",".join(names))
    assert changes("1", "2") == want and changes("1", "1") == {}
    assert {url for url, (change, _) in changes("2", "1").items() if change == "added"} == older.keys() - newer.keys()
    assert len(table.differing_ranges("1", "2")) <= len(want)


def test_bids_come_from_markup_if_the_statistics_have_none(spark):
    """Pages made up for the test."""
    page = '<h1>1990 Opel Kadett</h1><ul class="stats-list"><li>{}</li></ul><span {}</span>'
    pages = spark.createDataFrame([
        (1, "bat_legacy", "u1", page.format("5 comments", 'data-bids="1,204">x'), None),
        (2, "bat_legacy", "u2", page.format("5 comments", 'class="bid-count">17'), None),
        (3, "bat_legacy", "u3", page.format("8 bids", 'data-bids="9">x'), None),
        (4, "bat_legacy", "u4", page.format("5 comments", ">x"), None),
    ], "seq long, source string, url string, html string, error string").withColumn("fetched_at", F.current_timestamp())
    origins = spark.createDataFrame([("opel", "Germany")], "make string, origin string")
    assert {r.seq: r.bids for r in extraction.extract_bat_legacy(pages, origins).collect()} == {1: "1204", 2: "17", 3: "8", 4: None}
