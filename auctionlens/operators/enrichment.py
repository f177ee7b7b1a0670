"""Deriving missing listing attributes from text already stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.dates import PAGE_YEAR_MAX, SITE_A_TITLE_YEAR, SITE_A_URL_YEAR, era_of, year_from_patterns
from auctionlens.functions.text import first_digit_run, nullify, number_truncated, utrim
from auctionlens.operators.extraction import make_after_first_word, make_from_model

# Site B sale dates are written month/day/two-digit year.
SITE_B_SALE_DATE = "M/d/yy"
LATE_AFTER_DAYS = 90


def _ok_rows(history: DataFrame) -> DataFrame:
    return history.filter(nullify(F.col("error")).isNull())


def _origin_lookup(df: DataFrame, origins: DataFrame, make: Column) -> DataFrame:
    """Left join on the lower-cased make; the origin table is a small
    dimension that Catalyst broadcasts."""
    dim = origins.select(F.col("make").alias("_mk"), F.col("origin").alias("_origin"))
    return df.withColumn("_mk", F.lower(make)).join(dim, "_mk", "left").drop("_mk")


def enrich_bat_listings(history: DataFrame, origins: DataFrame) -> DataFrame:
    """Make, numeric year, era and origin for site A rows without an error."""
    text = F.coalesce(nullify(F.col("title")), nullify(F.col("model")))
    make = F.coalesce(nullify(F.col("make")), make_after_first_word(text))
    year_num = number_truncated(nullify(F.col("year")))
    base = _ok_rows(history).select(
        "seq", "auction_url", make.alias("make"), year_num.alias("year_num")
    ).withColumn("era", era_of(F.col("year_num")))
    return _origin_lookup(base, origins, F.col("make")).select(
        "seq", "auction_url", "make", "year_num", "era", F.col("_origin").alias("origin")
    )


def fill_cnb_makes(history: DataFrame) -> DataFrame:
    stored = nullify(F.col("make"))
    stored = F.when(F.length(utrim(stored)) > 0, stored)
    guess = make_from_model(nullify(F.col("model")))
    return history.select(
        "seq",
        F.coalesce(stored, guess).alias("make"),
        (stored.isNull() & guess.isNotNull()).alias("filled"),
    )


def backfill_years(history: DataFrame) -> DataFrame:
    """Years for site A rows stored without one: URL rules, then title rules."""
    url_year = year_from_patterns(F.col("auction_url"), SITE_A_URL_YEAR, 1900, PAGE_YEAR_MAX)
    text = F.coalesce(nullify(F.col("title")), nullify(F.col("model")))
    title_year = year_from_patterns(text, SITE_A_TITLE_YEAR, 1900, PAGE_YEAR_MAX)
    return (
        _ok_rows(history)
        .filter(nullify(F.col("year")).isNull())
        .select(
            "seq", "auction_url",
            F.coalesce(url_year, title_year).alias("year"),
            F.when(url_year.isNotNull(), "url").when(title_year.isNotNull(), "title").alias("origin"),
        )
    )


def relisted_vins(deduped: DataFrame) -> DataFrame:
    """Cars offered under two or more URLs, by VIN, with first and last sale."""
    vin_raw = nullify(utrim(F.col("vin")))
    vin = F.upper(vin_raw)
    sale = F.to_date(F.try_to_timestamp(F.col("sale_date"), F.lit(SITE_B_SALE_DATE)))
    amount = first_digit_run(F.col("sale_amount"), "$,")
    rows = deduped.select(
        vin.alias("vin"), "auction_url", "seq", sale.alias("sale"), amount.alias("amount")
    ).filter(F.col("vin").isNotNull() & (F.col("vin") != ""))
    dated = F.when(F.col("sale").isNotNull(), F.struct("sale", "seq"))
    latest = F.when(F.col("sale").isNotNull(), F.struct(F.col("sale"), (-F.col("seq")).alias("s")))
    return (
        rows.groupBy("vin")
        .agg(
            F.count_distinct("auction_url").alias("listings"),
            F.min("sale").alias("first_sale"),
            F.max("sale").alias("last_sale"),
            F.min_by("amount", dated).alias("first_amount"),
            F.max_by("amount", latest).alias("last_amount"),
        )
        .filter(F.col("listings") >= 2)
    )


def late_rows(history: DataFrame) -> DataFrame:
    """How late site B rows are collected after the sale, per sale quarter."""
    sale = F.try_to_timestamp(F.col("sale_date"), F.lit(SITE_B_SALE_DATE))
    scraped = F.try_to_timestamp(F.col("scraped_date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    rows = history.select(sale.alias("sale"), scraped.alias("scraped")).filter(F.col("sale").isNotNull())
    sale_q = F.date_format("sale", "yyyy'Q'Q")
    scraped_q = F.date_format("scraped", "yyyy'Q'Q")
    late = F.col("scraped") > F.col("sale") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return rows.groupBy(sale_q.alias("sale_quarter")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("scraped").isNull()).alias("no_scraped"),
        F.count_if(late).alias("late"),
        F.count_if(scraped_q != sale_q).alias("shifted"),
    )
