"""Maintaining listing histories: dedup rules, profiles and validation.

Dedup is an aggregate keyed by URL that picks a whole row by its order key.
The pick (min_by / max_by over a struct of the row) is combined map-side,
so a URL stored many times costs one row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.dates import SALE_DATE_FORMATS, SCRAPED_FORMAT, parse_first, quarter_label, validated_year
from auctionlens.functions.text import has_digit, nullify, number_truncated, utrim


def dedup_by_url(df: DataFrame, keep: str, order: str = "seq", key: str = "auction_url") -> DataFrame:
    """One row per key: the row with the least ('first') or greatest ('last')
    order value.  A null key forms one group."""
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.min_by(row, F.col(order)) if keep == "first" else F.max_by(row, F.col(order))
    return df.groupBy(F.col(key).alias("_k")).agg(pick.alias("_r")).select("_r.*")


def keep_first(df: DataFrame) -> DataFrame:
    return dedup_by_url(df, "first")


def keep_last(df: DataFrame) -> DataFrame:
    return dedup_by_url(df, "last")


def _per_url(history: DataFrame, keep: str, count_errors: bool) -> DataFrame:
    """One row per URL: stored rows, error rows and the kept row's year."""
    year = number_truncated(nullify(F.col("year")))
    pick = F.min_by if keep == "first" else F.max_by
    err = F.count_if(nullify(F.col("error")).isNotNull()) if count_errors else F.lit(0).cast("bigint")
    return history.groupBy("auction_url").agg(
        F.count(F.lit(1)).alias("n"),
        err.alias("e"),
        pick(year, F.col("seq")).alias("kept_year"),
    )


def store_profile(store: str, history: DataFrame, keep: str, count_errors: bool) -> DataFrame:
    """Rows, distinct URLs, duplicates, error rows and the year range of the
    deduplicated rows, from one aggregate per URL."""
    return _per_url(history, keep, count_errors).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("auction_url").alias("urls"),
        F.sum("e").cast("bigint").alias("error_rows"),
        F.min("kept_year").alias("min_year"),
        F.max("kept_year").alias("max_year"),
    ).select(
        F.lit(store).alias("store"), "rows", "urls", (F.col("rows") - F.col("urls")).alias("duplicates"),
        "error_rows", "min_year", "max_year",
    )


def compaction_summary(store: str, history: DataFrame, keep: str) -> DataFrame:
    """Rows before and after dedup, and the year range after it."""
    return _per_url(history, keep, False).agg(
        F.sum("n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.min("kept_year").alias("min_year"),
        F.max("kept_year").alias("max_year"),
    ).select(
        F.lit(store).alias("store"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("removed"), "min_year", "max_year",
    )


def validate_listings(store: str, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows failing a usability rule, with the first failed rule named.

    Rules in order: error_row, no_model, bad_year, no_date, bad_count.
    """
    cols = history.columns

    def opt(name: str) -> Column:
        return nullify(F.col(name)) if name in cols else F.lit(None).cast("string")

    model = utrim(opt("model"))
    year_text = opt("year")
    year_ok = validated_year(year_text, F.lit(None).cast("string"), as_of.year + 2)
    quarter = F.coalesce(
        quarter_label(parse_first(opt("scraped_date"), [SCRAPED_FORMAT])),
        quarter_label(parse_first(opt("sale_date"), SALE_DATE_FORMATS)),
    )
    bad_count = F.lit(False)
    for c in ["views", "bids", "comments"]:
        v = opt(c)
        bad_count = bad_count | (v.isNotNull() & ~has_digit(v))
    rule = (
        F.when(opt("error").isNotNull(), "error_row")
        .when(model.isNull() | (model == "") | (model == "nan"), "no_model")
        .when(year_text.isNotNull() & year_ok.isNull(), "bad_year")
        .when(quarter.isNull(), "no_date")
        .when(bad_count, "bad_count")
    )
    return history.select(F.lit(store).alias("store"), "seq", "auction_url", rule.alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def passing_rows(history: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The rows of `history`, unchanged, that `validate_listings` did not quarantine."""
    return history.join(quarantined.select("seq"), "seq", "left_anti")
