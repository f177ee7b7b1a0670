"""Discovering listing URLs and computing the fetch frontier.

Sitemaps and index pages arrive as fetched documents; each is exploded into
URL rows where it is read.  The frontier is an anti-join against the stored
histories, which Spark runs as a broadcast or a shuffled hash/sort-merge
anti-join depending on the size of the history side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.markup import decode_entities, open_tag
from auctionlens.functions.text import nullify, utrim

SITE_A_BASE = "https://www.lotgarage.example"
SITE_B_BASE = "https://www.bidcar.example"

_LOC = r"(?s)<loc>(.*?)</loc>"


def sitemap_locs(sitemaps: DataFrame) -> DataFrame:
    """One row per complete <loc> element, in document order, duplicates kept.

    A truncated document yields the elements complete before the cut.
    """
    locs = F.regexp_extract_all(F.col("xml"), F.lit(_LOC), F.lit(1))
    return sitemaps.select(
        "seq", F.col("url").alias("doc_url"), F.posexplode(locs).alias("pos", "raw")
    ).select("seq", "doc_url", F.col("pos").cast("int"), decode_entities(utrim(F.col("raw"))).alias("loc"))


def _index_children(locs: DataFrame, index_suffix: str) -> DataFrame:
    """The newest auctions child that each fetch of a sitemap index names."""
    return (
        locs.filter(F.col("doc_url").endswith(index_suffix) & F.col("loc").contains("auctions"))
        .groupBy(F.col("seq").alias("index_seq"))
        .agg(F.min_by("loc", "pos").alias("child_url"))
    )


def sitemap_index_urls(sitemaps: DataFrame, index_suffix: str = "sitemap_index.xml") -> DataFrame:
    """Auction URLs of the first auctions child of each sitemap-index fetch.

    Each index fetch names one child (its first <loc> containing 'auctions');
    the child is joined to every fetch of that URL.
    """
    locs = sitemap_locs(sitemaps)
    children = _index_children(locs, index_suffix)
    child_locs = locs.filter(F.col("loc").contains("/auctions/")).select(
        F.col("seq").alias("child_seq"), F.col("doc_url").alias("child_url"), "pos",
        F.col("loc").alias("auction_url"),
    )
    return children.join(child_locs, "child_url").select("index_seq", "child_seq", "pos", "auction_url")


def indexed_auction_urls(sitemaps: DataFrame, index_suffix: str = "sitemap_index.xml") -> DataFrame:
    """Distinct auction URLs of all children that `sitemap_index_urls` follows.

    However often an index or a child was fetched, fetches are never paired.
    """
    locs = sitemap_locs(sitemaps)
    children = _index_children(locs, index_suffix).select(F.col("child_url").alias("doc_url")).distinct()
    found = locs.filter(F.col("loc").contains("/auctions/")).join(children, "doc_url", "left_semi")
    return found.select(F.col("loc").alias("auction_url")).distinct()


def absolute_url(href: Column, base: str, when_prefix: str) -> Column:
    """Prefix `base` when the link starts with `when_prefix` (site B: '/')."""
    return F.when(href.startswith(when_prefix), F.concat(F.lit(base), href)).otherwise(href)


def result_tile_urls(index_pages: DataFrame, base: str = SITE_A_BASE) -> DataFrame:
    """Links of the completed-auctions grid on site A results pages, in order.

    Only anchors directly inside div.listings-container.auctions-grid within
    #auctions-completed-container count; empty links are skipped.
    """
    grid_rx = (
        r"(?s)" + open_tag("div", elem_id="auctions-completed-container") + r"\s*"
        + open_tag("div", ("listings-container", "auctions-grid")) + r"(.*?)</div>"
    )
    grid = F.regexp_extract(F.col("html"), grid_rx, 1)
    anchors = F.regexp_extract_all(grid, F.lit(r"<a\b[^>]*>"), F.lit(0))
    hrefs = F.transform(anchors, lambda a: F.regexp_extract(a, r'\bhref="([^"]*)"', 1))
    kept = F.filter(hrefs, lambda h: F.length(h) > 0)
    href = F.col("href")
    return (
        index_pages.filter(F.col("source") == "bat")
        .select("seq", F.posexplode(kept).alias("pos", "href"))
        .select(
            "seq", F.col("pos").cast("int"),
            F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base), href)).alias("auction_url"),
        )
    )


def anchor_urls(index_pages: DataFrame, base: str = SITE_B_BASE, needle: str = "/auctions/") -> DataFrame:
    """Distinct absolute targets of anchors linking to auction paths (site B)."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(r'<a\b[^>]*?\bhref="([^"]*)"'), F.lit(1))
    return (
        index_pages.filter(F.col("source") == "cnb")
        .select(F.explode(hrefs).alias("href"))
        .filter(F.col("href").contains(needle))
        .select(absolute_url(F.col("href"), base, "/").alias("auction_url"))
        .distinct()
    )


def discovery_fallback(sitemap_found: DataFrame, anchors: DataFrame) -> DataFrame:
    """Sitemap URLs when there are any, else the anchor URLs; never both.

    The choice is made inside the plan: both candidate sets carry a priority
    and only rows of the best priority present are kept.
    """
    cands = (
        sitemap_found.select("auction_url").distinct().withColumn("origin", F.lit("sitemap"))
        .withColumn("priority", F.lit(0))
        .unionByName(anchors.select("auction_url").withColumn("origin", F.lit("anchors")).withColumn("priority", F.lit(1)))
    )
    best = cands.agg(F.min("priority").alias("priority"))
    return cands.join(F.broadcast(best), "priority", "left_semi").select("auction_url", "origin")


def stored_urls(history: DataFrame) -> DataFrame:
    """Distinct non-null URLs of a history: the right side of every anti-join."""
    return history.select("auction_url").filter(F.col("auction_url").isNotNull()).distinct()


def unseen(candidates: DataFrame, history: DataFrame, key: str = "auction_url") -> DataFrame:
    """Candidates whose URL is not stored (exact, case-sensitive)."""
    right = history.select(F.col("auction_url").alias(key)).filter(F.col(key).isNotNull())
    return candidates.join(right, key, "left_anti")


def first_occurrence(df: DataFrame, key: str = "auction_url") -> DataFrame:
    """One row per key with the (seq, pos) of its first occurrence."""
    first = F.min(F.struct("seq", "pos")).alias("f")
    return df.groupBy(key).agg(first).select(key, F.col("f.seq").alias("seq"), F.col("f.pos").alias("pos"))


def new_sitemap_urls(sitemaps: DataFrame, history: DataFrame, needle: str = "/listing/") -> DataFrame:
    cands = sitemap_locs(sitemaps).filter(F.col("loc").contains(needle))
    return unseen(cands, history, key="loc").select("seq", "pos", "loc")


def retry_frontier(history: DataFrame) -> DataFrame:
    """URLs whose every stored row is an error row, with the latest error."""
    err = nullify(F.col("error"))
    return (
        history.filter(F.col("auction_url").isNotNull())
        .groupBy("auction_url")
        .agg(
            F.bool_and(err.isNotNull()).alias("all_errors"),
            F.max_by(err, F.col("seq")).alias("last_error"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .filter("all_errors")
        .select("auction_url", "last_error", "attempts")
    )


def seen_urls(histories: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for store, h in histories:
        part = (
            h.filter(F.col("auction_url").isNotNull())
            .groupBy("auction_url")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(store).alias("store"), "auction_url", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_unseen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Anti-join against 64-bit hashes of the stored URLs instead of the URLs.

    The hash table is a fraction of the size of the URL column and joins on
    a long key.  A stored URL always hashes into the table, so it is never
    emitted; a new URL is missed only on a hash collision.
    """
    stored = history.filter(F.col("auction_url").isNotNull()).select(
        F.xxhash64("auction_url").alias("h")
    ).distinct()
    return (
        candidates.withColumn("h", F.xxhash64("auction_url"))
        .join(stored, "h", "left_anti")
        .drop("h")
    )

