"""Jobs that write: results publishing, history versions and CSV exchange."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.operators import history, reports
from auctionlens.operators.cleaning import clean_listings, union_sources
from auctionlens.plans.scoring import AS_OF, score_clean
from auctionlens.sources import csv_files
from auctionlens.sources.store import VersionedTable, read_history
from auctionlens.sources.tables import BAT_SCHEMA, CNB_SCHEMA, Tables, table_path
from auctionlens.sources.workspace import fresh_folder


def stamp_of(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%d_%H%M")


def publish_results(spark: SparkSession, results: DataFrame, root: str, as_of: dt.datetime) -> DataFrame:
    """Write the stamped results version, then the latest copy from it.

    The latest copy is itself a versioned table refreshed from the stamped
    version read back, so it is written only after the stamped write
    succeeded and always equals it.  Returns the latest copy read back.
    """
    return refresh_latest(results, VersionedTable(spark, f"{root}/results"), VersionedTable(spark, f"{root}/latest"), as_of)


def refresh_latest(results: DataFrame, stamped: VersionedTable, latest: VersionedTable, as_of: dt.datetime) -> DataFrame:
    stamp = stamp_of(as_of)
    stamped.write(results, stamp)
    latest.write(stamped.read(stamp), stamp)
    return latest.read()


def score_and_publish(spark: SparkSession, bat_location: str, cnb_location: str, rules: DataFrame,
                      root: str, as_of: dt.datetime) -> DataFrame | None:
    """Load both histories, clean, score, publish and write the leaderboards.

    Returns the published results ordered for reading, or None when there
    is nothing to score (then nothing is written).
    """
    bat = read_history(spark, bat_location, BAT_SCHEMA)
    cnb = read_history(spark, cnb_location, CNB_SCHEMA)
    union = union_sources([("BAT", bat), ("CNB", cnb)])
    clean = clean_listings(union, as_of)
    if clean.isEmpty():
        return None
    published = publish_results(spark, score_clean(clean, rules, as_of), root, as_of)
    stamp = stamp_of(as_of)
    boards = {
        "top_models": reports.top_models(published),
        "top_gainers": reports.top_gainers(published),
        "top_makes": reports.top_makes(published),
        "result_summary": reports.result_summary(published),
    }
    for name, df in boards.items():
        VersionedTable(spark, f"{root}/reports/{name}").write(df, stamp)
    return published.orderBy(F.desc("quarter"), F.desc("MII_Index"), F.asc("model"))


def score_csv_files(spark: SparkSession, places: dict[str, list[str]], rules: DataFrame, root: str,
                    as_of: dt.datetime) -> DataFrame | None:
    """Score listings kept as headed CSV files and save the market index as CSV.

    `places` names, per source tag, the locations to try in order.  Results are
    written as a stamped CSV version, then copied to the latest one.  Returns
    the latest copy, or None when there is nothing to score (then nothing is
    written).
    """
    found = [(tag, csv_files.load_listings(spark, locations)) for tag, locations in places.items()]
    sources = [(tag, df) for tag, df in found if df is not None]
    if not sources:
        return None
    clean = clean_listings(union_sources(sources), as_of)
    if clean.isEmpty():
        return None
    results = score_clean(clean, rules, as_of)
    stamped, latest = (csv_files.CsvVersions(spark, f"{root}/{name}", results.schema) for name in ("results", "latest"))
    return refresh_latest(results, stamped, latest, as_of)


# ---- jobs over a folder of stored tables -------------------------------------------------


def publish_results_job(spark: SparkSession, base: str) -> DataFrame:
    from auctionlens.plans.scoring import scored

    root = fresh_folder(spark, "published")
    return publish_results(spark, scored(spark, base), root, AS_OF).select(
        "model", "quarter", "MII_Index", "Quarter_Rank", "calculation_date"
    )


def score_and_publish_job(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_folder(spark, "scoring")
    out = score_and_publish(
        spark, table_path(base, "bat_listings"), table_path(base, "cnb_listings"),
        Tables(spark, base).social_rules, root, AS_OF,
    )
    if out is None:
        return spark.createDataFrame([], "model string, quarter string, MII_Score double, MII_Index double, "
                                         "Quarter_Rank int, MII_Momentum double, total_auctions bigint")
    return out.select("model", "quarter", "MII_Score", "MII_Index", "Quarter_Rank", "MII_Momentum", "total_auctions")


def write_history_version_job(spark: SparkSession, base: str) -> DataFrame:
    """Write site B's history as a new version and read the current one back.

    The table starts with a version of a day before, the history without its
    repeated rows; that one stays as the backup.
    """
    table, stored = VersionedTable(spark, fresh_folder(spark, "history_cnb")), Tables(spark, base).cnb_listings
    table.write(history.keep_first(stored), stamp_of(AS_OF - dt.timedelta(days=1)))
    table.write(stored, stamp_of(AS_OF))
    return table.read().select("seq", "auction_url", "model")


def compact_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicate both histories into new versions and report what changed."""
    t = Tables(spark, base)
    root = fresh_folder(spark, "compacted")
    stamp = stamp_of(AS_OF)
    VersionedTable(spark, f"{root}/bat_listings").write(history.keep_last(t.bat_listings), stamp)
    VersionedTable(spark, f"{root}/cnb_listings").write(history.keep_first(t.cnb_listings), stamp)
    return history.compaction_summary("bat", t.bat_listings, "last").unionByName(
        history.compaction_summary("cnb", t.cnb_listings, "first")
    )


def export_listings_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Export both histories as CSV; return both files read back as text."""
    t = Tables(spark, base)
    root = fresh_folder(spark, "export")
    columns = ["seq", "auction_url", "model", "year", "views"]
    parts = []
    for tag, df in [("BAT", t.bat_listings), ("CNB", t.cnb_listings)]:
        path = f"{root}/{tag.lower()}.csv"
        csv_files.write_listings_csv(df, path)
        parts.append(csv_files.read_csv_text(spark, path).select(F.lit(tag).alias("data_source"), *columns))
    return parts[0].unionByName(parts[1])


def load_history_or_empty_job(spark: SparkSession, base: str) -> DataFrame:
    return read_history(spark, table_path(base, "cnb_listings"), CNB_SCHEMA).select(
        "seq", "auction_url", "model", "sale_date"
    )
