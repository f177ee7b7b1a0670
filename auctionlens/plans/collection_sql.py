"""Reference SQL (DuckDB dialect) for discovery, history and enrichment jobs.

Written independently of the DataFrame code, over views named after the
stored tables; tests run both and compare them.
"""

from __future__ import annotations

from auctionlens.plans.scoring_sql import _WS, _nz

_SITE_A = "https://www.lotgarage.example"
_SITE_B = "https://www.bidcar.example"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _decode(c: str) -> str:
    for ent, ch in [("&quot;", '"'), ("&#39;", "''"), ("&apos;", "''"), ("&lt;", "<"), ("&gt;", ">"),
                    ("&nbsp;", " "), ("&middot;", "·"), ("&amp;", "&")]:
        c = f"replace({c}, '{ent}', '{ch}')"
    return c


SITEMAP_URLS_SQL = f"""
WITH d AS (SELECT seq, url, regexp_extract_all(xml, '(?s)<loc>(.*?)</loc>', 1) AS locs FROM sitemaps),
e AS (SELECT seq, url, locs, unnest(range(len(locs))) AS p FROM d)
SELECT seq, url AS doc_url, p::INTEGER AS pos, {_decode(_trim('locs[p + 1]'))} AS loc FROM e
"""

SITEMAP_INDEX_URLS_SQL = f"""
WITH l AS ({SITEMAP_URLS_SQL}),
idx AS (
  SELECT seq AS index_seq, arg_min(loc, pos) AS child_url FROM l
  WHERE suffix(doc_url, 'sitemap_index.xml') AND contains(loc, 'auctions') GROUP BY seq
)
SELECT idx.index_seq, l.seq AS child_seq, l.pos, l.loc AS auction_url
FROM idx JOIN l ON l.doc_url = idx.child_url WHERE contains(l.loc, '/auctions/')
"""

RESULT_TILE_URLS_SQL = f"""
WITH g AS (
  SELECT seq, regexp_extract(html, '(?s)<div[^>]*id="auctions-completed-container"[^>]*>\\s*<div[^>]*class="listings-container auctions-grid"[^>]*>(.*?)</div>', 1) AS grid
  FROM index_pages WHERE source = 'bat'
),
h AS (
  SELECT seq, list_filter(list_transform(regexp_extract_all(grid, '<a\\s[^>]*>'),
                                         lambda a: regexp_extract(a, 'href="([^"]*)"', 1)), lambda x: x <> '') AS hrefs
  FROM g
),
e AS (SELECT seq, hrefs, unnest(range(len(hrefs))) AS p FROM h)
SELECT seq, p::INTEGER AS pos,
       CASE WHEN starts_with(hrefs[p + 1], 'http') THEN hrefs[p + 1] ELSE '{_SITE_A}' || hrefs[p + 1] END AS auction_url
FROM e
"""

ANCHOR_URLS_SQL = f"""
WITH h AS (
  SELECT unnest(regexp_extract_all(html, '<a\\s[^>]*?href="([^"]*)"', 1)) AS href
  FROM index_pages WHERE source = 'cnb'
)
SELECT DISTINCT CASE WHEN starts_with(href, '/') THEN '{_SITE_B}' || href ELSE href END AS auction_url
FROM h WHERE contains(href, '/auctions/')
"""

DISCOVERY_FALLBACK_SQL = f"""
WITH s AS (SELECT DISTINCT auction_url FROM ({SITEMAP_INDEX_URLS_SQL}) x),
a AS ({ANCHOR_URLS_SQL})
SELECT auction_url, 'sitemap' AS origin FROM s
UNION ALL
SELECT auction_url, 'anchors' FROM a WHERE NOT EXISTS (SELECT 1 FROM s)
"""

NEW_URLS_SQL = f"""
SELECT seq, pos, loc FROM ({SITEMAP_URLS_SQL}) l
WHERE contains(loc, '/listing/')
  AND loc NOT IN (SELECT auction_url FROM bat_listings WHERE auction_url IS NOT NULL)
"""

FRONTIER_BAT_SQL = f"""
WITH t AS (
  SELECT * FROM ({RESULT_TILE_URLS_SQL}) r
  WHERE auction_url NOT IN (SELECT auction_url FROM bat_listings WHERE auction_url IS NOT NULL)
)
SELECT auction_url, seq, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_url ORDER BY seq, pos) AS rn FROM t
) q WHERE rn = 1
"""

FRONTIER_BAT_LEGACY_SQL = f"""
WITH l AS ({SITEMAP_URLS_SQL}),
t AS (
  SELECT loc AS auction_url, seq, pos FROM l
  WHERE starts_with(doc_url, '{_SITE_A}') AND contains(loc, '/listing/')
    AND loc NOT IN (SELECT auction_url FROM bat_listings WHERE auction_url IS NOT NULL)
)
SELECT auction_url, seq, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_url ORDER BY seq, pos) AS rn FROM t
) q WHERE rn = 1
"""

FRONTIER_CNB_SQL = f"""
SELECT auction_url, origin FROM ({DISCOVERY_FALLBACK_SQL}) d
WHERE auction_url NOT IN (SELECT auction_url FROM cnb_listings WHERE auction_url IS NOT NULL)
"""

RETRY_FRONTIER_SQL = f"""
SELECT auction_url, arg_max({_nz('error')}, seq) AS last_error, count(*)::BIGINT AS attempts
FROM bat_listings WHERE auction_url IS NOT NULL
GROUP BY auction_url HAVING bool_and({_nz('error')} IS NOT NULL)
"""

SEEN_URLS_SQL = """
SELECT 'bat' AS store, auction_url, count(*)::BIGINT AS rows FROM bat_listings
WHERE auction_url IS NOT NULL GROUP BY auction_url
UNION ALL
SELECT 'cnb', auction_url, count(*)::BIGINT FROM cnb_listings
WHERE auction_url IS NOT NULL GROUP BY auction_url
"""


def _dedup(table: str, direction: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_url ORDER BY seq {direction}) AS rn FROM {table}
) q WHERE rn = 1
"""


HISTORY_DEDUP_FIRST_SQL = f"SELECT auction_url, seq, bids, scraped_date FROM ({_dedup('cnb_listings', 'ASC')}) d"
HISTORY_DEDUP_LAST_SQL = f"SELECT auction_url, seq, bids, views, error FROM ({_dedup('bat_listings', 'DESC')}) d"

_YEAR_NUM = f"TRY_CAST(trunc(TRY_CAST({_nz('year')} AS DOUBLE)) AS INTEGER)"


def _profile(store: str, table: str, direction: str, errors: bool) -> str:
    err = f"(SELECT count(*) FILTER (WHERE {_nz('error')} IS NOT NULL) FROM {table})" if errors else "0"
    return f"""
SELECT '{store}' AS store, (SELECT count(*) FROM {table})::BIGINT AS rows,
       (SELECT count(DISTINCT auction_url) FROM {table})::BIGINT AS urls,
       ((SELECT count(*) FROM {table}) - (SELECT count(DISTINCT auction_url) FROM {table}))::BIGINT AS duplicates,
       ({err})::BIGINT AS error_rows,
       (SELECT min({_YEAR_NUM}) FROM ({_dedup(table, direction)}) d) AS min_year,
       (SELECT max({_YEAR_NUM}) FROM ({_dedup(table, direction)}) d) AS max_year
"""


STORE_PROFILE_SQL = _profile("bat", "bat_listings", "DESC", True) + " UNION ALL " + _profile(
    "cnb", "cnb_listings", "ASC", False
)


def _words(c: str) -> str:
    return f"string_split_regex({_trim(c)}, '{_WS}+')"


_MAKE_AFTER_FIRST = (
    "list_filter(" + _words(f"COALESCE({_nz('title')}, {_nz('model')})")
    + ", lambda w, i: i > 1 AND length(w) > 2 AND NOT regexp_full_match(w, '[0-9]+'))[1]"
)

ENRICH_BAT_LISTINGS_SQL = f"""
WITH b AS (
  SELECT seq, auction_url, COALESCE({_nz('make')}, {_MAKE_AFTER_FIRST}) AS make, {_YEAR_NUM} AS year_num
  FROM bat_listings WHERE {_nz('error')} IS NULL
)
SELECT seq, auction_url, b.make, year_num,
       CASE WHEN year_num IS NULL THEN NULL WHEN year_num < 1950 THEN 'Pre-War'
            WHEN year_num < 1970 THEN 'Classic' WHEN year_num < 1990 THEN 'Modern Classic'
            WHEN year_num < 2010 THEN 'Modern' ELSE 'Contemporary' END AS era,
       o.origin
FROM b LEFT JOIN make_origins o ON o.make = lower(b.make)
"""

_MAKES = "['toyota', 'honda', 'ford', 'chevrolet', 'bmw', 'mercedes', 'audi', 'volkswagen', 'nissan', 'mazda', 'porsche', 'ferrari']"

FILL_CNB_MAKES_SQL = f"""
WITH c AS (
  SELECT seq,
         CASE WHEN length({_trim(_nz('make'))}) > 0 THEN {_nz('make')} END AS stored,
         list_filter(string_split_regex(COALESCE({_nz('model')}, ''), '{_WS}+'),
                     lambda w: list_contains({_MAKES}, lower(w)))[1] AS guess
  FROM cnb_listings
)
SELECT seq, COALESCE(stored, guess) AS make, (stored IS NULL AND guess IS NOT NULL) AS filled FROM c
"""


def _year_rule(c: str, patterns: list[str]) -> str:
    parts = []
    for p in patterns:
        y = f"TRY_CAST(NULLIF(regexp_extract({c}, '{p}', 1), '') AS INTEGER)"
        parts.append(f"CASE WHEN {y} BETWEEN 1900 AND 2030 THEN {y} END")
    return "COALESCE(" + ", ".join(parts) + ")"


_URL_YEAR = _year_rule("auction_url", [r"/listing/(\d{4})-", r"/listing/[^/]*?(\d{4})"])
_TITLE_YEAR = _year_rule(
    f"COALESCE({_nz('title')}, {_nz('model')})", [r"^(\d{4})\s+", r"\((\d{4})\)", r"\b(\d{4})\b"]
)

BACKFILL_YEARS_SQL = f"""
SELECT seq, auction_url, COALESCE({_URL_YEAR}, {_TITLE_YEAR}) AS year,
       CASE WHEN {_URL_YEAR} IS NOT NULL THEN 'url' WHEN {_TITLE_YEAR} IS NOT NULL THEN 'title' END AS origin
FROM bat_listings WHERE {_nz('error')} IS NULL AND {_nz('year')} IS NULL
"""

RELISTED_VINS_SQL = f"""
WITH d AS ({_dedup('cnb_listings', 'ASC')}),
v AS (
  SELECT upper({_nz(_trim('vin'))}) AS vin, auction_url, seq,
         try_strptime(sale_date, '%m/%d/%y')::DATE AS sale,
         TRY_CAST(NULLIF(regexp_extract(replace(replace(sale_amount, '$', ''), ',', ''), '([0-9]+)', 1), '') AS BIGINT) AS amount
  FROM d
)
SELECT vin, count(DISTINCT auction_url)::BIGINT AS listings, min(sale) AS first_sale, max(sale) AS last_sale,
       arg_min(amount, strftime(sale, '%Y%m%d')::BIGINT * 1000000000 + seq) FILTER (WHERE sale IS NOT NULL) AS first_amount,
       arg_max(amount, strftime(sale, '%Y%m%d')::BIGINT * 1000000000 - seq) FILTER (WHERE sale IS NOT NULL) AS last_amount
FROM v WHERE vin IS NOT NULL AND vin <> ''
GROUP BY vin HAVING count(DISTINCT auction_url) >= 2
"""

LATE_ROWS_SQL = """
WITH r AS (
  SELECT try_strptime(sale_date, '%m/%d/%y') AS sale, try_strptime(scraped_date, '%Y-%m-%d %H:%M:%S') AS scraped
  FROM cnb_listings
)
SELECT strftime(sale, '%Y') || 'Q' || quarter(sale) AS sale_quarter, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE scraped IS NULL)::BIGINT AS no_scraped,
       count(*) FILTER (WHERE scraped > sale + INTERVAL 90 DAY)::BIGINT AS late,
       count(*) FILTER (WHERE strftime(scraped, '%Y') || 'Q' || quarter(scraped)
                              <> strftime(sale, '%Y') || 'Q' || quarter(sale))::BIGINT AS shifted
FROM r WHERE sale IS NOT NULL GROUP BY 1
"""

_CLEAN_DOC = "regexp_replace(html, '(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->', '', 'g')"
_SALE_LINE = '(?s)<span[^>]*class="info-value noborder-tiny"[^>]*>[^<]*(?:<[^/][^>]*>[^<]*)*<strong'

FETCH_ERRORS_SQL = f"""
SELECT seq, source, url,
       CASE WHEN error IS NOT NULL THEN substr(error, 1, 100) ELSE 'timeout' END AS error,
       fetched_at
FROM listing_pages
WHERE error IS NOT NULL
   OR (source = 'bat' AND NOT COALESCE(regexp_matches({_CLEAN_DOC}, '{_SALE_LINE}'), false))
"""

ORACLES = {
    "sitemap_urls": SITEMAP_URLS_SQL,
    "sitemap_index_urls": SITEMAP_INDEX_URLS_SQL,
    "result_tile_urls": RESULT_TILE_URLS_SQL,
    "anchor_urls": ANCHOR_URLS_SQL,
    "discovery_fallback": DISCOVERY_FALLBACK_SQL,
    "new_urls": NEW_URLS_SQL,
    "frontier_bat": FRONTIER_BAT_SQL,
    "frontier_bat_legacy": FRONTIER_BAT_LEGACY_SQL,
    "frontier_cnb": FRONTIER_CNB_SQL,
    "retry_frontier": RETRY_FRONTIER_SQL,
    "seen_urls": SEEN_URLS_SQL,
    "history_dedup_first": HISTORY_DEDUP_FIRST_SQL,
    "history_dedup_last": HISTORY_DEDUP_LAST_SQL,
    "store_profile": STORE_PROFILE_SQL,
    "enrich_bat_listings": ENRICH_BAT_LISTINGS_SQL,
    "fill_cnb_makes": FILL_CNB_MAKES_SQL,
    "backfill_years": BACKFILL_YEARS_SQL,
    "relisted_vins": RELISTED_VINS_SQL,
    "late_rows": LATE_ROWS_SQL,
    "fetch_errors": FETCH_ERRORS_SQL,
}
