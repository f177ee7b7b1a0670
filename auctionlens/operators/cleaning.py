"""Union the stored listing histories and type them for scoring.

All of this is narrow, per-row work (no shuffle): tagging, null-token
handling, number parsing, year validation and quarter assignment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.dates import (
    SALE_DATE_FORMATS,
    SCRAPED_FORMAT,
    parse_first,
    quarter_label,
    validated_year,
)
from auctionlens.functions.text import count_or_zero, nullify, utrim

# URL slug used as the model when a source has neither model nor title.
MODEL_SLUG = r"/listing/([^/]+)$"

# Quarter label of rows whose date did not parse, in the compatible mode.
COMPAT_NO_QUARTER = "NaT"


def tag_source(df: DataFrame, tag: str, position: int) -> DataFrame:
    """Add the source tag and the source's position in the union order."""
    return df.withColumns({"data_source": F.lit(tag), "source_pos": F.lit(position)})


def with_model_fallback(df: DataFrame) -> DataFrame:
    """Give a source without a model column one, from title or URL slug."""
    if "model" in df.columns:
        return df
    if "title" in df.columns:
        return df.withColumn("model", F.col("title"))
    slug = F.regexp_extract(F.col("auction_url"), MODEL_SLUG, 1)
    return df.withColumn("model", F.when(slug != "", slug))


def union_sources(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Tag each (tag, table) and union them by column name, in list order.

    A column absent from one source is null for its rows.  Row order is
    carried by (source_pos, seq); nothing is dropped or deduplicated.
    """
    out = None
    for pos, (tag, df) in enumerate(sources):
        part = tag_source(with_model_fallback(df), tag, pos)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _opt(df: DataFrame, name: str) -> Column:
    return nullify(F.col(name)) if name in df.columns else F.lit(None).cast("string")


def clean_listings(union: DataFrame, as_of: dt.datetime, compat: bool = False) -> DataFrame:
    """Typed listings ready for scoring.

    Keeps one row per union row whose trimmed model is usable; repeated rows
    all stay.  Counts and amount become numbers (0 when absent), the model
    year is validated against ``as_of``, and the sale quarter comes from the
    collection time, else the sale date, per row.

    ``compat`` reproduces earlier published index results: quarter from the collection
    time only (else 'NaT'), and no year fallback from the model text.
    """
    max_year = as_of.year + 2
    model = utrim(nullify(F.col("model")))
    scraped = _opt(union, "scraped_date")
    sale = _opt(union, "sale_date")
    if compat:
        quarter = F.coalesce(
            quarter_label(parse_first(scraped, [SCRAPED_FORMAT] + SALE_DATE_FORMATS)),
            F.lit(COMPAT_NO_QUARTER),
        )
    else:
        quarter = F.coalesce(
            quarter_label(parse_first(scraped, [SCRAPED_FORMAT])),
            quarter_label(parse_first(sale, SALE_DATE_FORMATS)),
        )
    year = validated_year(_opt(union, "year"), model, max_year, compat)
    cols = {
        "data_source": F.col("data_source"),
        "source_pos": F.col("source_pos"),
        "seq": F.col("seq"),
        "auction_url": F.col("auction_url"),
        "model": model,
        "make": _opt(union, "make"),
        "views_numeric": count_or_zero(_opt(union, "views")),
        "bids_numeric": count_or_zero(_opt(union, "bids")),
        "comments_numeric": count_or_zero(_opt(union, "comments")),
        "sale_amount_numeric": count_or_zero(_opt(union, "sale_amount"), "$,"),
        "year": year,
        "car_age": (F.lit(as_of.year) - F.coalesce(year, F.lit(as_of.year))).cast("int"),
        "quarter": quarter,
        "sale_type": _opt(union, "sale_type"),
        "seller_type": _opt(union, "seller_type"),
    }
    return (
        union.select(*[c.alias(n) for n, c in cols.items()])
        .filter(F.col("model").isNotNull() & (F.col("model") != "") & (F.col("model") != "nan"))
    )


CLEAN_COLUMNS = [
    "data_source", "seq", "auction_url", "model", "make", "views_numeric", "bids_numeric",
    "comments_numeric", "sale_amount_numeric", "year", "car_age", "quarter",
]
