"""Date, quarter and model-year expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auctionlens.functions.text import col_of, number_truncated

# Collection time stamps written by the site B collector.
SCRAPED_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Sale-date layouts seen on both sites, tried in this order.  Two-digit
# years read as 20yy.
SALE_DATE_FORMATS = ["yyyy-MM-dd", "M/d/yy", "M/d/yyyy", "MMM d, yyyy", "MMMM d, yyyy"]

# Model-year eras: (exclusive upper bound, label); years from the last
# bound on are 'Contemporary'.
ERAS = [(1950, "Pre-War"), (1970, "Classic"), (1990, "Modern Classic"), (2010, "Modern")]
LAST_ERA = "Contemporary"


def parse_first(c, formats) -> Column:
    """First format that parses the whole text, as a timestamp; else null."""
    c = col_of(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def quarter_label(ts) -> Column:
    """'YYYYQn' of a timestamp; these labels sort in time order."""
    return F.date_format(col_of(ts), "yyyy'Q'Q")


def scraped_ts(c) -> Column:
    return parse_first(c, [SCRAPED_FORMAT])


def sale_ts(c) -> Column:
    return parse_first(c, SALE_DATE_FORMATS)


def era_of(year) -> Column:
    """Era label of a numeric model year; null stays null."""
    y = col_of(year)
    expr = None
    for bound, label in ERAS:
        expr = F.when(y < bound, label) if expr is None else expr.when(y < bound, label)
    return expr.when(y.isNotNull(), LAST_ERA)


def in_range(y: Column, lo: int, hi: int) -> Column:
    return F.when(y.between(lo, hi), y)


def first_match_year(text, pattern: str, lo: int, hi: int, group: int = 1) -> Column:
    """Year from the first match of `pattern`, kept only if within [lo, hi].

    Only the first match is judged: a later match is never tried.  The year is
    looked up among the allowed ones, so that the generated code has the pattern
    once; extraction has many of them and there is a limit to a method's size.
    """
    year = F.regexp_extract(col_of(text), pattern, group).try_cast("int")
    return F.get(F.sequence(F.lit(lo), F.lit(hi)), year - lo)


def year_from_patterns(text, patterns, lo: int, hi: int) -> Column:
    """First pattern whose first match is a year within [lo, hi]."""
    return F.coalesce(*[first_match_year(text, p, lo, hi) for p in patterns])


# Site A listing URLs and titles.
SITE_A_URL_YEAR = [r"/listing/(\d{4})-", r"/listing/[^/]*?(\d{4})"]
SITE_A_TITLE_YEAR = [r"^(\d{4})\s+", r"\((\d{4})\)", r"\b(\d{4})\b"]
# Site B listing URLs.
SITE_B_URL_YEAR = [r"/auctions/[^/]*-(\d{4})-", r"/auctions/(\d{4})-", r"-(\d{4})-"]
# A whole word from 1900 to 2099.
YEAR_WORD = r"\b((?:19|20)\d{2})\b"
# Upper bound of URL and title year rules on both sites.
PAGE_YEAR_MAX = 2030


def validated_year(year_text, model, max_year: int, compat: bool = False) -> Column:
    """Stored year if it is a number within 1900..max_year, else a year word
    of the model text within that range.

    With `compat`, the model fallback behaves as in earlier published results: it
    only ever saw the two-digit century, which never passes, so it yields null.
    """
    stored = in_range(number_truncated(year_text), 1900, max_year)
    if compat:
        return stored
    return F.coalesce(stored, first_match_year(model, YEAR_WORD, 1900, max_year))
