"""URL discovery on made-up sitemap and index documents."""

import datetime as dt

from auctionlens.operators import discovery

T0 = dt.datetime(2024, 1, 1)


def test_sitemap_locs_truncated_and_padded(spark):
    xml = ("<urlset><url><loc>\n  https://a.example/listing/x?a=1&amp;b=2  </loc></url>"
           "<url><loc>https://a.example/listing/x?a=1&amp;b=2</loc></url><url><loc>https://a.example/li")
    df = spark.createDataFrame([(1, "https://a.example/s.xml", xml, T0), (2, "https://a.example/e.xml", "<urlset></urlset>", T0)],
                               "seq bigint, url string, xml string, fetched_at timestamp")
    rows = [(r["seq"], r["pos"], r["loc"]) for r in discovery.sitemap_locs(df).orderBy("seq", "pos").collect()]
    assert rows == [(1, 0, "https://a.example/listing/x?a=1&b=2"), (1, 1, "https://a.example/listing/x?a=1&b=2")]


def test_index_follows_first_auctions_child(spark):
    idx = ("<sitemapindex><sitemap><loc>https://b.example/pages.xml</loc></sitemap>"
           "<sitemap><loc> https://b.example/sitemaps/auctions-2.xml </loc></sitemap>"
           "<sitemap><loc>https://b.example/sitemaps/auctions-1.xml</loc></sitemap></sitemapindex>")
    child = "<urlset><url><loc>https://b.example/auctions/a</loc></url><url><loc>https://b.example/about</loc></url></urlset>"
    other = "<urlset><url><loc>https://b.example/auctions/z</loc></url></urlset>"
    df = spark.createDataFrame(
        [(0, "https://b.example/sitemap_index.xml", idx, T0), (1, "https://b.example/sitemaps/auctions-2.xml", child, T0),
         (2, "https://b.example/sitemaps/auctions-1.xml", other, T0),
         (3, "https://b.example/sitemap_index.xml", "<sitemapindex></sitemapindex>", T0)],
        "seq bigint, url string, xml string, fetched_at timestamp")
    rows = [tuple(r) for r in discovery.sitemap_index_urls(df).collect()]
    assert rows == [(0, 1, 0, "https://b.example/auctions/a")]


def test_result_tiles_and_anchors(spark):
    bat = ('<div id="featured"><div class="listings-container auctions-grid"><a href="/listing/f/">F</a></div></div>'
           '<div id="auctions-completed-container"><div class="listings-container auctions-grid">'
           '<a href="/listing/a/" class="listing-card"><h3>A</h3></a><a href="" class="listing-card">E</a>'
           '<a href="https://www.lotgarage.example/listing/b/" class="listing-card">B</a>'
           '<a href="/listing/a/" class="listing-card">A</a></div></div>')
    cnb = ('<a href="/auctions/">All</a><a class="card" href="/auctions/x/1">1</a>'
           '<a href="/auctions/x/1#comments">c</a><a href="https://elsewhere.example/auctions/y">p</a>'
           '<a href="/Auctions/z">no</a><a class="card" href="/auctions/x/1">again</a>')
    df = spark.createDataFrame([(0, "bat", "r", bat, T0), (1, "cnb", "p", cnb, T0)],
                               "seq bigint, source string, url string, html string, fetched_at timestamp")
    tiles = [(r["pos"], r["auction_url"]) for r in discovery.result_tile_urls(df).orderBy("pos").collect()]
    base = "https://www.lotgarage.example"
    assert tiles == [(0, base + "/listing/a/"), (1, base + "/listing/b/"), (2, base + "/listing/a/")]
    anchors = sorted(r[0] for r in discovery.anchor_urls(df).collect())
    b = "https://www.bidcar.example"
    assert anchors == sorted([b + "/auctions/", b + "/auctions/x/1", b + "/auctions/x/1#comments",
                              "https://elsewhere.example/auctions/y"])


def test_fallback_is_all_or_nothing(spark):
    s = spark.createDataFrame([("u1",), ("u1",)], "auction_url string")
    a = spark.createDataFrame([("a1",)], "auction_url string")
    none = spark.createDataFrame([], "auction_url string")
    assert sorted(tuple(r) for r in discovery.discovery_fallback(s, a).collect()) == [("u1", "sitemap")]
    assert sorted(tuple(r) for r in discovery.discovery_fallback(none, a).collect()) == [("a1", "anchors")]


def test_hashed_anti_join_never_emits_stored(spark):
    cands = spark.createDataFrame([(f"u{i}",) for i in range(200)], "auction_url string")
    stored = spark.createDataFrame([(f"u{i}",) for i in range(0, 200, 3)] + [(None,)], "auction_url string")
    got = {r[0] for r in discovery.approx_unseen(cands, stored).collect()}
    exact = {r[0] for r in discovery.unseen(cands, stored).collect()}
    assert got <= exact and len(got) >= 0.99 * len(exact)
