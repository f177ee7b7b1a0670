"""Fetched listing pages to listing records, one layout per collector.

Input is a table of fetched pages ``(seq, source, url, html, fetched_at,
error)``.  Each extractor is a single projection of built-in expressions, so
pages are processed where they are read, with no shuffle (except the small
origin lookup of the older layout).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlens.functions.dates import (
    PAGE_YEAR_MAX,
    SITE_A_TITLE_YEAR,
    SITE_A_URL_YEAR,
    SITE_B_URL_YEAR,
    YEAR_WORD,
    era_of,
    year_from_patterns,
)
from auctionlens.functions.markup import (
    decode_entities,
    element_pattern,
    field_text,
    first_group,
    inner,
    open_tag,
    plain_text,
    strip_tags,
    text_of,
    without_noise,
)
from auctionlens.functions.text import once, utrim

# Makes recognised in site B model text when a page states none.
SITE_B_MAKES = [
    "Toyota", "Honda", "Ford", "Chevrolet", "BMW", "Mercedes", "Audi", "Volkswagen", "Nissan",
    "Mazda", "Porsche", "Ferrari",
]

# Fact keys read from site B's definition lists.
SITE_B_FACT_KEYS = [
    "make", "model", "vin", "engine", "drivetrain", "transmission", "body_style",
    "exterior_color", "interior_color", "title_status", "location", "mileage",
]

# Labelled items on site A pages that become record columns; the rest stay
# in the attributes map.
SITE_A_LABEL_COLUMNS = ["make", "model", "category"]

ERROR_MAX_CHARS = 100

# The sale line: span.info-value.noborder-tiny holding a strong.  Group 1 is
# the text before the strong, group 2 the strong's content.
_SALE_LINE = (
    r"(?s)" + open_tag("span", ("info-value", "noborder-tiny")) + r"((?:(?!</span>).)*?)<strong\b[^>]*>(.*?)</strong>"
)


def _blank_null(c: Column) -> Column:
    return F.when(F.length(c) > 0, c)


def has_sale_line(html) -> Column:
    return F.coalesce(without_noise(html).rlike(_SALE_LINE), F.lit(False))


def fetch_error_text(error: Column) -> Column:
    return F.substring(error, 1, ERROR_MAX_CHARS)


def _last_per_label(entries: Column) -> Column:
    """Keep, for each label, only its last entry (document order kept)."""

    def firsts(rev):
        labels = F.transform(rev, lambda e: e["label"])
        return once(labels, lambda known: F.filter(rev, lambda e, i: F.array_position(known, e["label"]) == i + 1))

    return F.reverse(once(F.reverse(entries), firsts))


def site_a_label_entries(doc: Column) -> Column:
    """(label, value) of each labelled group item, last value per label.

    label: the item's strong.group-title-label text, lower-cased.  value: the
    item's text with the label text removed wherever it occurs; items with
    an empty value are skipped.
    """
    wrap = F.regexp_extract(
        doc, r"(?s)" + open_tag("div", ("group-item-wrap",)) + r"((?:\s*<div\b[^>]*>.*?</div>)*)", 1
    )
    items = F.regexp_extract_all(wrap, F.lit(element_pattern("div", ("group-item",))), F.lit(1))
    label_rx = element_pattern("strong", ("group-title-label",))

    def texts(item):
        return F.struct(plain_text(F.regexp_extract(item, label_rx, 1)).alias("label"), decode_entities(strip_tags(item)).alias("text"))

    def entry(e):
        return F.struct(F.lower(e["label"]).alias("label"), utrim(F.replace(e["text"], e["label"], F.lit(""))).alias("value"))

    labelled = F.filter(F.transform(items, texts), lambda e: F.length(e["label"]) > 0)
    entries = F.filter(F.transform(labelled, entry), lambda e: F.length(e["value"]) > 0)
    return _last_per_label(entries)


def extract_bat(pages: DataFrame) -> DataFrame:
    """Current-layout site A pages to records; failed or unfinished pages
    become error rows carrying only the URL and a short reason.

    Work is staged: the cleaned page, then the page regions, then the
    fields, so each costly regular expression runs once per page.
    """
    staged = pages.filter(F.col("source") == "bat").select(
        "seq", F.col("url").alias("auction_url"), "error", without_noise(F.col("html")).alias("doc")
    )
    doc = F.col("doc")
    line_head = F.concat(F.regexp_extract(doc, _SALE_LINE, 1), F.regexp_extract(doc, _SALE_LINE, 2))
    stats = F.regexp_extract(
        doc, r"(?s)" + open_tag("div", elem_id="listing-actions-stats") + r"(.*?</div>\s*)</div>", 1
    )
    bid_table = F.regexp_extract(doc, r"(?s)" + open_tag("table", elem_id="listing-bid") + r"(.*?)</table>", 1)
    staged = staged.select(
        "seq", "auction_url", "error",
        F.coalesce(doc.rlike(_SALE_LINE), F.lit(False)).alias("line_found"),
        text_of(line_head).alias("line_head"),
        text_of(F.regexp_extract(doc, _SALE_LINE, 2)).alias("sale_amount"),
        F.regexp_extract_all(stats, F.lit(r"(?s)<span\b[^>]*>(.*?)</span>"), F.lit(1)).alias("stat_spans"),
        F.get(F.regexp_extract_all(bid_table, F.lit(r"(?s)<tr\b[^>]*>(.*?)</tr>"), F.lit(1)), 1).alias("row2"),
        field_text(doc, "div", ("item", "additional")).alias("seller"),
        field_text(doc, "span", ("date",)).alias("date_text"),
        text_of(
            first_group(
                doc,
                r"(?s)<a\b[^>]*>\s*<span\b[^>]*>\s*" + open_tag("span", ("info-value",)) + r"(.*?)</span>",
            )
        ).alias("comments"),
        field_text(doc, "td", ("listing-stats-value", "number-bids-value")).alias("bids"),
        field_text(doc, "h1", ("listing-title",)).alias("title"),
        site_a_label_entries(doc).alias("attribute_entries"),
    )
    err = F.when(F.col("error").isNotNull(), fetch_error_text(F.col("error"))).when(
        ~F.col("line_found"), F.lit("timeout")
    )
    staged = staged.withColumns({"_err": err, "_labels": F.map_from_entries("attribute_entries")})
    labels = F.col("_labels")
    end_span_rx = r"(?s)<span\b([^>]*)>(.*?)</span>"
    fields = {
        "sale_type": F.when(
            F.lower(F.col("line_head")).startswith("sold for"), F.lit("sold")
        ).otherwise(F.lit("high bid")),
        "sale_date": _blank_null(utrim(F.replace(F.col("date_text"), F.lit("on "), F.lit("")))),
        "sale_amount": F.col("sale_amount"),
        "comments": F.col("comments"),
        "bids": F.col("bids"),
        "views": text_of(F.get(F.col("stat_spans"), 0)),
        "watchers": text_of(F.get(F.col("stat_spans"), 1)),
        "end_date": text_of(first_group(F.col("row2"), end_span_rx, 2)),
        "end_timestamp": first_group(first_group(F.col("row2"), end_span_rx, 1), r'data-ends="([^"]*)"'),
        "title": F.col("title"),
        "model": F.coalesce(labels["model"], F.col("title")),
        "make": labels["make"],
        "seller_type": _blank_null(utrim(F.regexp_replace(F.col("seller"), r"^[^:]*:", ""))),
        "category": labels["category"],
        "attributes": F.map_filter(labels, lambda k, v: ~k.isin(SITE_A_LABEL_COLUMNS)),
        "attribute_entries": F.col("attribute_entries"),
    }
    ok = F.col("_err").isNull()
    return staged.select(
        "seq", "auction_url", *[F.when(ok, c).alias(n) for n, c in fields.items()], F.col("_err").alias("error")
    )


BAT_RECORD_COLUMNS = [
    "seq", "auction_url", "sale_type", "sale_date", "sale_amount", "comments", "bids", "views",
    "watchers", "end_date", "end_timestamp", "title", "model", "make", "seller_type", "attributes",
    "error",
]


def site_a_year(url: Column, title: Column) -> Column:
    """Model year of a site A listing: from the URL, else from the title."""
    return F.coalesce(
        year_from_patterns(url, SITE_A_URL_YEAR, 1900, PAGE_YEAR_MAX),
        year_from_patterns(title, SITE_A_TITLE_YEAR, 1900, PAGE_YEAR_MAX),
    )


def make_after_first_word(text: Column) -> Column:
    """First word after the first that is longer than two characters and
    not all digits ('1967 MG Midget' gives 'Midget')."""
    words = F.split(utrim(text), r"(?U)\s+")
    rest = F.filter(
        words, lambda w, i: (i > 0) & (F.char_length(w) > 2) & ~w.rlike(r"^[0-9]+$")
    )
    return F.get(rest, 0)


def _count_in(text: Column, noun: str) -> Column:
    """'N noun(s)' in text with commas dropped; null if absent."""
    return F.replace(F.regexp_substr(text, F.lit(rf"(?i),*\d[\d,]*(?=\s*{noun})")), F.lit(","), F.lit(""))


# Markup fallbacks for the older layout's view count, tried in order.
LEGACY_VIEW_MARKUP = [
    r'(?i)class="views"[^>]*>([\d,]+)',
    r'(?i)data-views="([\d,]+)"',
    r"(?i)>([\d,]+)\s*views?",
]
# The same for its bid count, in one pass over the page.
LEGACY_BID_MARKUP = [r'(?i)(?:class="bid-count"[^>]*>|data-bids=")([\d,]+)']
LEGACY_LOCATION_MARKUP = [r'(?i)class="location"[^>]*>([^<]+)']
# Seller markers in raw markup, tried in order; the first that matches decides.
LEGACY_SELLER_MARKUP = [r"(?i)seller[^>]*dealer", r"(?i)seller[^>]*private", r'(?i)class="seller-type"[^>]*>([^<]+)']
# Price locations of the older layout, tried in order; a price must hold '$'.
LEGACY_PRICE_CLASSES = ["current-bid", "bid-value", "winning-bid", "final-bid"]


def _first_markup(html: Column, patterns: list[str]) -> Column:
    return F.coalesce(*[_blank_null(F.replace(first_group(html, p), F.lit(","), F.lit(""))) for p in patterns])


def keyword_sale_type(status: Column) -> Column:
    s = F.lower(status)
    return F.when(s.contains("sold"), "sold").when(s.contains("reserve"), "reserve not met").otherwise(s)


def _seller_legacy(html: Column) -> Column:
    hit = F.coalesce(*[F.regexp_substr(html, F.lit(p)) for p in LEGACY_SELLER_MARKUP])
    h = F.lower(hit)
    return F.when(h.contains("dealer"), "Dealer").when(h.contains("private"), "Private")


def extract_bat_legacy(pages: DataFrame, origins: DataFrame) -> DataFrame:
    """Older-layout site A pages to 19-column records with make, era and
    origin derived from the title; failed fetches are left out."""
    dim = origins.select(F.col("make").alias("_make_key"), F.col("origin"))
    records = legacy_fields(pages).withColumn("_make_key", F.lower(F.col("make")))
    return records.join(dim, "_make_key", "left").select(*LEGACY_COLUMNS)


def legacy_fields(pages: DataFrame, keep_failed: bool = False) -> DataFrame:
    """What older-layout site A pages show by themselves, with error and fetched_at.

    Failed fetches are left out unless `keep_failed`.  Staged: page texts first,
    then the fields derived from them.
    """
    raw = F.col("html")
    wanted = F.col("source") == "bat_legacy"
    if not keep_failed:
        wanted = wanted & F.col("error").isNull()
    doc = F.col("doc")
    nested_bid = inner(F.col("bid_box"), classes=("bid-value",))
    fragments = {
        "model": inner(doc, "h1"),
        "stats": inner(doc, classes=("stats-list",)),
        "ended": inner(doc, classes=("time-ended",)),
        "status": inner(doc, classes=("sale-status",)),
        "category": inner(doc, classes=("category-tag",)),
        **{f"price_{i}": inner(doc, classes=(c,)) for i, c in enumerate(LEGACY_PRICE_CLASSES, 1)},
    }
    prices = [f"price_{i}" for i in range(len(LEGACY_PRICE_CLASSES) + 1)]
    staged = (
        pages.filter(wanted)
        .select(
            "seq", "error", "fetched_at", F.col("url").alias("auction_url"), without_noise(raw).alias("doc"),
            _first_markup(raw, LEGACY_VIEW_MARKUP).alias("markup_views"),
            _first_markup(raw, LEGACY_BID_MARKUP).alias("markup_bids"),
            F.coalesce(*[_blank_null(utrim(decode_entities(first_group(raw, p)))) for p in LEGACY_LOCATION_MARKUP]).alias("location"),
            _seller_legacy(raw).alias("seller_type"),
        )
        .withColumns({"bid_box": inner(doc, "div", ("current-bid",)), **fragments})
        .withColumn("price_0", nested_bid)
        .drop("doc", "bid_box")
    )
    texts = [*[c for c in fragments if c not in prices], *prices]
    staged = staged.withColumns({c: plain_text(F.col(c)) for c in texts})
    staged = staged.withColumns({c: _blank_null(F.col(c)) for c in texts})
    price = F.coalesce(*[F.when(F.col(c).contains("$"), F.col(c)) for c in prices])
    staged = staged.withColumn("sale_amount", price).drop(*prices)
    model, stats = F.col("model"), F.col("stats")
    staged = staged.withColumn("year", _blank_null(F.regexp_extract(model, YEAR_WORD, 1)))
    return staged.select(
        "seq", "error", "fetched_at", "auction_url", "model", "year",
        make_after_first_word(model).alias("make"),
        era_of(F.col("year").try_cast("int")).alias("era"),
        "sale_amount",
        _count_in(stats, "comment").alias("comments"),
        F.coalesce(_count_in(stats, "bid"), F.col("markup_bids")).alias("bids"),
        _count_in(stats, "watcher").alias("watchers"),
        F.coalesce(_count_in(stats, "view"), F.col("markup_views")).alias("views"),
        "location",
        F.col("ended").alias("sale_date"),
        F.col("ended").alias("end_date"),
        F.when(F.col("status").isNotNull(), keyword_sale_type(F.col("status"))).alias("sale_type"),
        "seller_type", "category",
        F.lit(None).cast("string").alias("partner"),
        F.lit(None).cast("string").alias("end_timestamp"),
    )


LEGACY_COLUMNS = [
    "seq", "auction_url", "model", "year", "make", "origin", "era", "sale_amount", "comments",
    "bids", "watchers", "views", "location", "sale_date", "end_date", "sale_type", "seller_type",
    "category", "partner", "end_timestamp",
]


def _site_b_words(text: Column) -> Column:
    """Collapse white space, delete every 'save' (any case) with the white
    space around it, trim."""
    t = F.regexp_replace(text, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"(?iU)\s*save\s*", "")
    return utrim(t)


def site_b_clean(text: Column) -> Column:
    """The text's words as above, or null when nothing is left."""
    return _blank_null(_site_b_words(text))


def site_b_text(doc: Column, tag: str = r"\w+", classes: tuple[str, ...] = ()) -> Column:
    return site_b_clean(decode_entities(strip_tags(inner(doc, tag, classes))))


def site_b_fact_entries(doc: Column, every_key: bool = False) -> Column:
    """(key, value) of every dt in a dl and its next sibling element; only
    record keys unless `every_key`.

    Keys and values come from two scans of the definition lists with the
    same pair pattern, zipped back together in document order.
    """
    dls = F.array_join(F.regexp_extract_all(doc, F.lit(r"(?s)<dl\b[^>]*>(.*?)</dl>"), F.lit(1)), "")
    pair_rx = r"(?s)<dt\b[^>]*>(.*?)</dt>\s*<(\w+)\b[^>]*>(.*?)</\2>"

    def key_value_pairs(lists):
        keys, values = (F.regexp_extract_all(lists, F.lit(pair_rx), F.lit(group)) for group in (1, 3))
        return F.arrays_zip(keys.alias("k"), values.alias("v"))

    def with_key(p):
        key_text = utrim(decode_entities(strip_tags(p["k"])))
        return F.struct(F.lower(F.replace(key_text, F.lit(" "), F.lit("_"))).alias("key"), p["v"].alias("value"))

    def wanted(e):
        return F.length(e["key"]) > 0 if every_key else e["key"].isin(SITE_B_FACT_KEYS)

    def with_value(e):
        return F.struct(e["key"].alias("key"), _site_b_words(decode_entities(strip_tags(e["value"]))).alias("value"))

    facts = F.filter(F.transform(once(dls, key_value_pairs), with_key), wanted)
    return F.filter(F.transform(facts, with_value), lambda e: F.length(e["value"]) > 0)


def fact_value(entries: Column, key: str) -> Column:
    """Last value of `key`, except 'model', where the first wins."""
    vals = F.filter(entries, lambda e: e["key"] == key)
    return F.try_element_at(vals, F.lit(1 if key == "model" else -1))["value"]


def make_from_model(model: Column) -> Column:
    """First model word equal, ignoring case, to a known make; in the word's
    own case.  Words are split on white space only."""
    words = F.split(F.coalesce(model, F.lit("")), r"(?U)\s+")
    known = [m.lower() for m in SITE_B_MAKES]
    return F.get(F.filter(words, lambda w: F.lower(w).isin(known)), 0)


def site_b_year(url: Column, model: Column) -> Column:
    return F.coalesce(
        year_from_patterns(url, SITE_B_URL_YEAR, 1900, PAGE_YEAR_MAX),
        _blank_null(F.regexp_extract(model, YEAR_WORD, 1)).try_cast("int"),
    ).cast("string")


def _digit_run_or_zero(text: Column) -> Column:
    return F.coalesce(_blank_null(F.regexp_extract(text, r"(\d+)", 1)), F.lit("0"))


def extract_cnb(pages: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Site B pages to 22-column records (failed fetches kept, with their
    `error`, only when `keep_failed`).

    Staged like the site A extractor: page regions first, then fields.
    """
    wanted = F.col("source") == "cnb"
    if not keep_failed:
        wanted = wanted & F.col("error").isNull()
    carried = ["error", "fetched_at"] if keep_failed else []
    staged = pages.filter(wanted).select(
        "seq", "url", "fetched_at", *(["error"] if keep_failed else []),
        without_noise(F.col("html")).alias("doc"),
    )
    doc = F.col("doc")
    staged = staged.select(
        "seq", "url", "fetched_at", *(["error"] if keep_failed else []),
        site_b_fact_entries(doc).alias("facts"),
        site_b_text(doc, "h1").alias("h1"),
        site_b_text(doc, "span", ("value",)).alias("status"),
        field_text(doc, "span", ("views",)).alias("views_text"),
        site_b_text(doc, "span", ("bid-value",)).alias("sale_amount"),
        site_b_text(doc, "span", ("time-ended",)).alias("sale_date"),
        site_b_text(doc, "li", ("num-bids",)).alias("bids_text"),
        site_b_text(doc, classes=("comments-count",)).alias("comments_text"),
        site_b_text(doc, "li", ("seller",)).alias("seller"),
    )
    facts = F.col("facts")
    staged = staged.withColumn("model", F.coalesce(F.col("h1"), fact_value(facts, "model")))
    model = F.col("model")
    status = F.col("status")
    cols = {
        "seq": F.col("seq"),
        "auction_url": F.col("url"),
        "model": model,
        "make": F.coalesce(fact_value(facts, "make"), make_from_model(model)),
    }
    for k in SITE_B_FACT_KEYS[2:]:
        cols[k] = fact_value(facts, k)
    cols.update(
        {
            "sale_amount": F.col("sale_amount"),
            "sale_date": F.col("sale_date"),
            "sale_type": F.when(status.isNotNull(), keyword_sale_type(status)),
            "bids": _digit_run_or_zero(F.col("bids_text")),
            "views": F.replace(F.col("views_text"), F.lit(","), F.lit("")),
            "comments": _digit_run_or_zero(F.col("comments_text")),
            "seller": F.col("seller"),
            "year": site_b_year(F.col("url"), model),
            "scraped_date": F.date_format(F.col("fetched_at"), "yyyy-MM-dd HH:mm:ss"),
        }
    )
    for c in carried:
        cols[c] = F.col(c)
    return staged.select(*[c.alias(n) for n, c in cols.items()])


CNB_RECORD_COLUMNS = [
    "seq", "auction_url", "model", "make", "vin", "engine", "drivetrain", "transmission",
    "body_style", "exterior_color", "interior_color", "title_status", "location", "mileage",
    "sale_amount", "sale_date", "sale_type", "bids", "views", "comments", "seller", "year",
    "scraped_date",
]


def bat_attributes(pages: DataFrame) -> DataFrame:
    """One row per (page, label) of site A's labelled items, last value wins."""
    doc = without_noise(F.col("html"))
    return (
        pages.filter((F.col("source") == "bat") & F.col("error").isNull())
        .select("seq", F.explode(site_a_label_entries(doc)).alias("e"))
        .select("seq", F.col("e.label").alias("label"), F.col("e.value").alias("value"))
    )


def cnb_facts(pages: DataFrame, every_key: bool = False) -> DataFrame:
    """One row per (page, fact key); the last value wins, the first for model.
    Keys are those of the record, or all with `every_key`."""
    doc = without_noise(F.col("html"))
    facts = pages.filter((F.col("source") == "cnb") & F.col("error").isNull()).select(
        "seq", F.posexplode(site_b_fact_entries(doc, every_key)).alias("pos", "e")
    )
    order = F.when(F.col("e.key") == "model", F.col("pos")).otherwise(-F.col("pos"))
    return facts.groupBy("seq", F.col("e.key").alias("key")).agg(
        F.min_by(F.col("e.value"), order).alias("value")
    )


def fetch_errors(pages: DataFrame) -> DataFrame:
    """Failed fetches, and site A pages without a sale line ('timeout')."""
    no_line = (F.col("source") == "bat") & ~has_sale_line(F.col("html"))
    err = F.when(F.col("error").isNotNull(), fetch_error_text(F.col("error"))).when(no_line, F.lit("timeout"))
    return (
        pages.select("seq", "source", "url", err.alias("error"), F.col("fetched_at").cast("timestamp_ntz"))
        .filter(F.col("error").isNotNull())
    )


def year_coverage(bat_records: DataFrame) -> DataFrame:
    """Share of extracted site A records with a model year; error rows carry
    no year but count in the denominator."""
    year = F.when(F.col("error").isNull(), site_a_year(F.col("auction_url"), F.col("title")))
    return bat_records.agg(
        F.count(F.lit(1)).alias("rows"), F.count(year).alias("with_year")
    ).withColumn(
        "pct", F.when(F.col("rows") > 0, F.lit(100.0) * F.col("with_year") / F.col("rows"))
    )
