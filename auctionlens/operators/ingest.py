"""Merging newly extracted listing records into a stored history.

A run extracts only pages of URLs the history does not hold yet, filters
records that are unfinished or carry too little data, and merges them after
the stored rows under the site's dedup rule.  Appended rows get order keys
after every stored one, so "first" and "last" keep meaning arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlens.functions.text import number_truncated, nullify
from auctionlens.operators import discovery, extraction
from auctionlens.operators.history import dedup_by_url
from auctionlens.sources.workspace import materialize

# Largest number of URLs attempted in one capped site B run.
SITE_B_RUN_CAP = 300


def sufficient(model: Column, views: Column, bids: Column) -> Column:
    """A record worth keeping: a model, a view count, or a non-zero bid count."""
    return F.coalesce(
        (F.length(model) > 0) | (F.length(views) > 0) | (bids.try_cast("bigint") != 0), F.lit(False)
    )


def completed(sale_date: Column) -> Column:
    """A site B record whose auction has ended (its sale date is not blank)."""
    return F.coalesce(sale_date.rlike(r"(?U)\S"), F.lit(False))


def pages_for(pages: DataFrame, source: str, urls: DataFrame) -> DataFrame:
    """Fetched pages of one collector whose URL is in `urls` (auction_url)."""
    wanted = urls.select(F.col("auction_url").alias("url")).distinct()
    return pages.filter(F.col("source") == source).join(wanted, "url", "left_semi")


def append_rows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows followed by new rows, new seq values after the stored ones.

    A new row's seq is (greatest stored seq + 1 + its page seq): unique and
    in page order, computed with a scalar subquery rather than a driver value.
    """
    offset = history.select(F.coalesce(F.max("seq") + 1, F.lit(0)).cast("bigint")).scalar()
    shifted = new_rows.withColumn("seq", (F.col("seq") + offset).cast("bigint"))
    return history.unionByName(shifted, allowMissingColumns=True)


def merge(history: DataFrame, new_rows: DataFrame, keep: str) -> DataFrame:
    return dedup_by_url(append_rows(history, new_rows), keep)


def bat_storage_rows(records: DataFrame) -> DataFrame:
    """Current-layout records in the stored layout: attributes as the list of
    (label, value) pairs in page order, and the model year as text, which the
    page itself does not state.  Error rows have no year."""
    year = F.when(F.col("error").isNull(), extraction.site_a_year(F.col("auction_url"), F.col("title")))
    return records.drop("attributes").withColumnRenamed("attribute_entries", "attributes").withColumn("year", year.cast("string"))


def new_bat_rows(history: DataFrame, index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Records of fetched site A pages whose URL is on a results page and not in `history`."""
    tiles = discovery.result_tile_urls(index_pages).select("auction_url")
    fresh = discovery.unseen(tiles.distinct(), history)
    return bat_storage_rows(extraction.extract_bat(pages_for(pages, "bat", fresh)))


def ingest_bat(history: DataFrame, index_pages: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new rows, merged history) for one site A current-layout run."""
    new_rows = new_bat_rows(history, index_pages, pages)
    return new_rows, merge(history, new_rows, "last")


def _extracted(records: DataFrame) -> DataFrame:
    """The same rows, below which no filter is pushed: there it would repeat
    the extraction of all fields that it tests."""
    return records.select(F.inline(F.array(F.struct(*records.columns))))


def legacy_accepted(records: DataFrame) -> DataFrame:
    return _extracted(records).filter(sufficient(F.col("model"), F.col("views"), F.col("bids")))


def cnb_accepted(records: DataFrame) -> DataFrame:
    return _extracted(records).filter(
        completed(F.col("sale_date")) & sufficient(F.col("model"), F.col("views"), F.col("bids"))
    )


def ingest_bat_legacy(history: DataFrame, sitemaps: DataFrame, pages: DataFrame, origins: DataFrame,
                      site_base: str = discovery.SITE_A_BASE) -> tuple[DataFrame, DataFrame]:
    docs = sitemaps.filter(F.col("url").startswith(site_base))
    cands = discovery.sitemap_locs(docs).filter(F.col("loc").contains("/listing/"))
    fresh = discovery.unseen(cands.select(F.col("loc").alias("auction_url")).distinct(), history)
    records = extraction.extract_bat_legacy(pages_for(pages, "bat_legacy", fresh), origins)
    new_rows = legacy_accepted(records)
    return new_rows, merge(history, new_rows, "first")


def site_b_candidates(sitemaps: DataFrame, index_pages: DataFrame) -> DataFrame:
    return discovery.discovery_fallback(
        discovery.indexed_auction_urls(sitemaps), discovery.anchor_urls(index_pages)
    )


def ingest_cnb(history: DataFrame, sitemaps: DataFrame, index_pages: DataFrame,
               pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    fresh = discovery.unseen(site_b_candidates(sitemaps, index_pages).select("auction_url"), history)
    records = extraction.extract_cnb(pages_for(pages, "cnb", fresh))
    new_rows = cnb_accepted(records)
    return new_rows, merge(history, new_rows, "first")


def export_order(df: DataFrame) -> DataFrame:
    """The stored file order of site B and older site A histories: model
    year descending, rows without a year last."""
    return df.orderBy(F.desc_nulls_last(number_truncated(nullify(F.col("year")))), F.col("seq"))


def numbered_frontier(frontier: DataFrame, order: str, parts: int | None = None) -> DataFrame:
    """Consecutive 0-based positions of the frontier in `order` (unique values).

    The frontier is range-partitioned on `order`, so partition i holds a
    contiguous run of positions; each partition numbers its own rows and
    adds the row count of the partitions before it.  The rows are written with
    their partition once, because a second pass over the range partitioning
    may draw other boundaries.  The count table has one row per partition, so
    it is broadcast.
    """
    spark = frontier.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(frontier.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id()), "frontier")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_part").orderBy(order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.row_number().over(local) - 1).cast("long"))
        .drop("_part", "_offset")
    )


def catch_up_cnb(history: DataFrame, candidates: DataFrame, pages: DataFrame,
                 cap: int = SITE_B_RUN_CAP) -> DataFrame:
    """Added rows of successive capped site B runs, with their run number.

    The frontier is fixed for the whole catch-up and each URL is attempted
    once, so every run's work is known up front: URLs are numbered by their
    first fetched page and run r takes positions [(r-1)*cap, r*cap).
    """
    fresh = discovery.unseen(candidates.select("auction_url").distinct(), history)
    site_pages = pages_for(pages, "cnb", fresh)
    first_page = site_pages.groupBy("url").agg(F.min("seq").alias("seq"))
    numbered = numbered_frontier(first_page, "seq")
    runs = numbered.withColumn("run", (F.floor(F.col("position") / cap) + 1).cast("int"))
    attempted = site_pages.join(runs.select("seq", "run"), "seq")
    records = extraction.extract_cnb(attempted.drop("run")).join(runs.select("seq", "run"), "seq")
    return cnb_accepted(records)


def page_checks(pages: DataFrame) -> DataFrame:
    """Each fetched page's outcome as far as the page alone decides it: failed,
    in_progress, insufficient, or null.  No page is joined with another."""
    failed = F.col("error").isNotNull()
    cols = ["seq", "source", "url", "fetched_at", "failed", "unfinished", "enough"]
    bat = pages.filter(F.col("source") == "bat").select(
        "seq", "source", "url", "fetched_at", failed.alias("failed"),
        (~extraction.has_sale_line(F.col("html"))).alias("unfinished"), F.lit(True).alias("enough"),
    )
    legacy = extraction.legacy_fields(pages, keep_failed=True).select(
        "seq", F.lit("bat_legacy").alias("source"), F.col("auction_url").alias("url"), "fetched_at",
        F.col("error").isNotNull().alias("failed"), F.lit(False).alias("unfinished"),
        sufficient(F.col("model"), F.col("views"), F.col("bids")).alias("enough"),
    )
    cnb = extraction.extract_cnb(pages.filter(F.col("source") == "cnb"), keep_failed=True).select(
        "seq", F.lit("cnb").alias("source"), F.col("auction_url").alias("url"), "fetched_at",
        F.col("error").isNotNull().alias("failed"),
        (~completed(F.col("sale_date"))).alias("unfinished"),
        sufficient(F.col("model"), F.col("views"), F.col("bids")).alias("enough"),
    )
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.coalesce(F.col("unfinished"), F.lit(False)), "in_progress")
        .when(~F.coalesce(F.col("enough"), F.lit(False)), "insufficient")
    )
    flags = bat.select(*cols).unionByName(legacy.select(*cols)).unionByName(cnb.select(*cols))
    return flags.select("seq", "source", "url", "fetched_at", outcome.alias("outcome"))


def page_outcomes(pages: DataFrame, bat_history: DataFrame, cnb_history: DataFrame) -> DataFrame:
    """Each fetched page's outcome: failed, in_progress, insufficient, seen or
    accepted, tested in that order.

    Every page is classified from its own row (no self-join), so the same
    plan also runs on a stream; the stored URLs are a static right side.
    """
    site_a = discovery.stored_urls(bat_history).select(F.col("auction_url").alias("url"), F.lit("A").alias("site"))
    site_b = discovery.stored_urls(cnb_history).select(F.col("auction_url").alias("url"), F.lit("B").alias("site"))
    stored = site_a.unionByName(site_b).withColumn("stored", F.lit(True))
    site = F.when(F.col("source") == "cnb", "B").otherwise("A")
    known = F.when(F.col("stored").isNotNull(), "seen").otherwise("accepted")
    return (
        page_checks(pages).withColumn("site", site)
        .join(stored, ["url", "site"], "left")
        .select("seq", "source", "url", "fetched_at", F.coalesce("outcome", known).alias("outcome"))
    )


OUTCOMES = ["failed", "in_progress", "insufficient", "seen", "accepted"]


def outcome_counts(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    return outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
    )
