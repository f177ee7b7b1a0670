"""Reference SQL (DuckDB dialect) for the scoring jobs.

Each constant states what one scoring job returns, written independently of
the DataFrame code, over views named after the stored tables.  Tests run
both and compare them.
"""

from __future__ import annotations

# Unicode white space, as a character class body for RE2.
_WS = r"[\s\x{0B}\x{85}\p{Zs}\x{2028}\x{2029}]"


def _nz(c: str) -> str:
    """SQL for `c` with null-like cell values turned into NULL."""
    return (
        f"CASE WHEN {c} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', "
        f"'<NA>', '#N/A') THEN NULL ELSE {c} END"
    )


def _count(c: str, strip: str = ",") -> str:
    inner = c
    for ch in strip:
        inner = f"replace({inner}, '{ch}', '')"
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({inner}, '([0-9]+)', 1), '') AS BIGINT), 0)"


UNION_SQL = """
SELECT 'BAT' AS data_source, 0 AS source_pos, seq, auction_url, model, make, year, views, bids,
       comments, sale_amount, sale_date, NULL::VARCHAR AS scraped_date, sale_type, seller_type
FROM bat_listings
UNION ALL
SELECT 'CNB', 1, seq, auction_url, model, make, year, views, bids, comments, sale_amount,
       sale_date, scraped_date, sale_type, NULL::VARCHAR
FROM cnb_listings
"""

UNION_SOURCES_SQL = f"""
SELECT data_source, seq, auction_url, model, make, year, views, bids, comments, sale_amount,
       sale_date, scraped_date
FROM ({UNION_SQL}) u
"""

_TRIMMED_MODEL = f"regexp_replace({_nz('model')}, '^{_WS}+|{_WS}+$', '', 'g')"

_YEAR_NUM = f"TRY_CAST(trunc(TRY_CAST({_nz('year')} AS DOUBLE)) AS INTEGER)"


def clean_sql(compat: bool = False) -> str:
    stored = f"CASE WHEN {_YEAR_NUM} BETWEEN 1900 AND 2027 THEN {_YEAR_NUM} END"
    if compat:
        year = stored
        quarter = (
            f"COALESCE(strftime(try_strptime({_nz('scraped_date')}, '%Y-%m-%d %H:%M:%S'), '%Y') || 'Q' || "
            f"quarter(try_strptime({_nz('scraped_date')}, '%Y-%m-%d %H:%M:%S')), 'NaT')"
        )
    else:
        word = "TRY_CAST(NULLIF(regexp_extract(tmodel, '\\b((?:19|20)\\d{2})\\b', 1), '') AS INTEGER)"
        year = f"COALESCE({stored}, CASE WHEN {word} BETWEEN 1900 AND 2027 THEN {word} END)"
        ts = (
            f"COALESCE(try_strptime({_nz('scraped_date')}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({_nz('sale_date')}, ['%Y-%m-%d', '%m/%d/%y', '%m/%d/%Y', '%b %d, %Y', '%B %d, %Y']))"
        )
        quarter = f"strftime({ts}, '%Y') || 'Q' || quarter({ts})"
    return f"""
SELECT data_source, source_pos, seq, auction_url, tmodel AS model, {_nz('make')} AS make,
       {_count(_nz('views'))} AS views_numeric,
       {_count(_nz('bids'))} AS bids_numeric,
       {_count(_nz('comments'))} AS comments_numeric,
       {_count(_nz('sale_amount'), '$,')} AS sale_amount_numeric,
       {year} AS year,
       2025 - COALESCE({year}, 2025) AS car_age,
       {quarter} AS quarter,
       {_nz('sale_type')} AS sale_type, {_nz('seller_type')} AS seller_type
FROM (SELECT *, {_TRIMMED_MODEL} AS tmodel FROM ({UNION_SQL}) u0) u
WHERE tmodel IS NOT NULL AND tmodel <> '' AND tmodel <> 'nan'
"""


CLEAN_LISTINGS_SQL = f"""
SELECT data_source, seq, auction_url, model, make, views_numeric, bids_numeric, comments_numeric,
       sale_amount_numeric, year, car_age, quarter
FROM ({clean_sql()}) c
"""


def _social_sql(models: str) -> str:
    return f"""
SELECT d.model,
       greatest(8000,
                COALESCE((SELECT floor(0.3 * r.mentions)::BIGINT FROM social_rules r
                          WHERE r.kind = 'keyword' AND contains(lower(d.model), r.keyword)
                          ORDER BY r.priority LIMIT 1), 0),
                COALESCE((SELECT max(r.mentions) FROM social_rules r
                          WHERE r.kind = 'floor' AND contains(lower(d.model), r.keyword)), 0)
       )::BIGINT AS instagram_mentions
FROM (SELECT DISTINCT model FROM ({models}) x) d
"""


SOCIAL_ESTIMATES_SQL = _social_sql(CLEAN_LISTINGS_SQL)


def panel_sql(compat: bool = False) -> str:
    clean = clean_sql(compat)
    key = "source_pos * 1000000000000 + seq"
    return f"""
WITH c AS ({clean}),
g AS (
  SELECT model, quarter,
         avg(views_numeric)::DOUBLE AS views_numeric, avg(bids_numeric)::DOUBLE AS bids_numeric,
         avg(comments_numeric)::DOUBLE AS comments_numeric,
         avg(sale_amount_numeric)::DOUBLE AS sale_amount_numeric,
         count(*)::BIGINT AS total_auctions,
         arg_min(year, {key}) FILTER (WHERE year IS NOT NULL) AS year,
         arg_min(car_age, {key}) FILTER (WHERE car_age IS NOT NULL) AS car_age,
         arg_min(make, {key}) FILTER (WHERE make IS NOT NULL) AS make
  FROM c WHERE quarter IS NOT NULL GROUP BY model, quarter
),
s AS ({_social_sql('SELECT model FROM g')})
SELECT g.model, g.quarter, views_numeric, bids_numeric, comments_numeric, sale_amount_numeric,
       total_auctions, year, car_age, make, s.instagram_mentions
FROM g JOIN s USING (model)
"""


MODEL_QUARTER_PANEL_SQL = panel_sql()

_METRICS = [
    "views_numeric", "bids_numeric", "comments_numeric", "sale_amount_numeric",
    "total_auctions", "instagram_mentions", "car_age",
]


def market_index_sql(compat: bool = False) -> str:
    zs = ",\n       ".join(
        f"CASE WHEN stddev_samp({m}::DOUBLE) OVER q > 0 THEN ({m} - avg({m}::DOUBLE) OVER q) / "
        f"stddev_samp({m}::DOUBLE) OVER q ELSE 0.0 END AS z_{m}"
        for m in _METRICS
    )
    return f"""
WITH p AS ({panel_sql(compat)}),
z AS (
  SELECT *,
       {zs}
  FROM p WINDOW q AS (PARTITION BY quarter)
),
s AS (
  SELECT *, (0.0 + 3.0 * z_views_numeric + 4.0 * z_bids_numeric + 3.5 * z_sale_amount_numeric
             + 1.5 * z_comments_numeric + 2.0 * z_total_auctions + 2.0 * z_instagram_mentions
             + 1.0 * z_car_age) / 17.0 AS MII_Score
  FROM z
),
i AS (
  SELECT *, CASE WHEN max(MII_Score) OVER q > min(MII_Score) OVER q
                 THEN (MII_Score - min(MII_Score) OVER q) / (max(MII_Score) OVER q - min(MII_Score) OVER q) * 100.0
                 ELSE 50.0 END AS MII_Index
  FROM s WINDOW q AS (PARTITION BY quarter)
)
SELECT model, quarter, views_numeric, bids_numeric, comments_numeric, sale_amount_numeric,
       total_auctions, year, car_age, instagram_mentions, make,
       z_views_numeric, z_bids_numeric, z_comments_numeric, z_sale_amount_numeric,
       z_total_auctions, z_instagram_mentions, z_car_age, MII_Score, MII_Index,
       (rank() OVER (PARTITION BY quarter ORDER BY MII_Index DESC))::INTEGER AS Quarter_Rank,
       MII_Index - lag(MII_Index) OVER (PARTITION BY model ORDER BY quarter) AS MII_Momentum,
       TIMESTAMP '2025-06-30 00:00:00' AS calculation_date,
       'z_views_numeric, z_bids_numeric, z_sale_amount_numeric, z_comments_numeric, z_total_auctions, z_instagram_mentions, z_car_age' AS components_used
FROM i
"""


MARKET_INDEX_SQL = market_index_sql()

MARKET_INDEX_COMPAT_SQL = f"""
SELECT model, quarter, total_auctions, year, car_age, instagram_mentions, make, MII_Score,
       MII_Index, Quarter_Rank, MII_Momentum
FROM ({market_index_sql(compat=True)}) r
"""

LATEST_QUARTER_RESULTS_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL})
SELECT model, quarter, MII_Index, Quarter_Rank, MII_Momentum, make FROM r
WHERE quarter = (SELECT max(quarter) FROM r)
"""

TOP_MODELS_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL}), l AS (SELECT * FROM r WHERE quarter = (SELECT max(quarter) FROM r))
SELECT (row_number() OVER (ORDER BY MII_Index DESC, model))::INTEGER AS position, model, MII_Index,
       MII_Score, views_numeric, bids_numeric, Quarter_Rank
FROM l ORDER BY MII_Index DESC, model LIMIT 10
"""

TOP_GAINERS_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL}),
l AS (SELECT * FROM r WHERE quarter = (SELECT max(quarter) FROM r) AND MII_Momentum IS NOT NULL)
SELECT (row_number() OVER (ORDER BY MII_Momentum DESC, MII_Index DESC, model))::INTEGER AS position,
       model, MII_Momentum, MII_Index
FROM l ORDER BY MII_Momentum DESC, MII_Index DESC, model LIMIT 5
"""

MAKE_STATS_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL})
SELECT make, avg(MII_Index) AS MII_Index, count(*)::BIGINT AS models FROM r
WHERE quarter = (SELECT max(quarter) FROM r) AND make IS NOT NULL GROUP BY make
"""

TOP_MAKES_SQL = f"""
WITH m AS ({MAKE_STATS_SQL})
SELECT (row_number() OVER (ORDER BY MII_Index DESC, make))::INTEGER AS position, make, MII_Index, models
FROM m ORDER BY MII_Index DESC, make LIMIT 5
"""

RESULT_SUMMARY_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL})
SELECT count(DISTINCT model)::BIGINT AS models, sum(total_auctions)::BIGINT AS auctions,
       max(quarter) AS latest_quarter,
       avg(MII_Index) FILTER (WHERE quarter = (SELECT max(quarter) FROM r)) AS latest_mean_index
FROM r
"""

QUARTER_LEADERS_SQL = f"""
SELECT quarter, model, MII_Score, MII_Index, MII_Momentum, total_auctions
FROM ({MARKET_INDEX_SQL}) r WHERE Quarter_Rank = 1
"""

MODEL_TRAJECTORY_SQL = f"""
WITH r AS ({MARKET_INDEX_SQL})
SELECT model, min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       count(*)::BIGINT AS quarters, min(Quarter_Rank)::INTEGER AS best_rank,
       (array_agg(quarter ORDER BY Quarter_Rank, quarter))[1] AS best_quarter,
       arg_max(MII_Index, quarter) AS last_index, sum(total_auctions)::BIGINT AS auctions
FROM r GROUP BY model
"""

MAKE_QUARTER_INDEX_SQL = f"""
SELECT make, quarter, avg(MII_Index) AS mean_index, count(*)::BIGINT AS models,
       sum(total_auctions)::BIGINT AS auctions
FROM ({MARKET_INDEX_SQL}) r WHERE make IS NOT NULL GROUP BY make, quarter
"""

SOURCE_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE data_source = 'BAT')::BIGINT AS bat,
       count(*) FILTER (WHERE data_source = 'CNB')::BIGINT AS cnb
FROM ({UNION_SQL}) u
"""

CLEAN_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT model)::BIGINT AS models,
       avg(views_numeric) AS mean_views, avg(bids_numeric) AS mean_bids,
       count(*) FILTER (WHERE quarter IS NULL)::BIGINT AS no_quarter
FROM ({clean_sql()}) c
"""

SELL_THROUGH_BY_QUARTER_SQL = f"""
SELECT data_source, quarter, count(*)::BIGINT AS auctions,
       count(*) FILTER (WHERE lower(regexp_replace(sale_type, '^{_WS}+|{_WS}+$', '', 'g')) = 'sold')::BIGINT AS sold,
       (count(*) FILTER (WHERE lower(regexp_replace(sale_type, '^{_WS}+|{_WS}+$', '', 'g')) = 'sold'))::DOUBLE / count(*) AS sell_through
FROM ({clean_sql()}) c WHERE quarter IS NOT NULL GROUP BY data_source, quarter
"""

ERA_PRICE_TREND_SQL = f"""
SELECT CASE WHEN year < 1950 THEN 'Pre-War' WHEN year < 1970 THEN 'Classic'
            WHEN year < 1990 THEN 'Modern Classic' WHEN year < 2010 THEN 'Modern'
            ELSE 'Contemporary' END AS era,
       quarter, count(*)::BIGINT AS auctions,
       count(*) FILTER (WHERE sale_amount_numeric > 0)::BIGINT AS priced,
       avg(sale_amount_numeric) FILTER (WHERE sale_amount_numeric > 0)::DOUBLE AS mean_price
FROM ({clean_sql()}) c WHERE quarter IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

ORIGIN_SHARE_SQL = f"""
WITH c AS ({clean_sql()}),
o AS (
  SELECT quarter, COALESCE(mo.origin, 'Unknown') AS origin
  FROM c LEFT JOIN make_origins mo
    ON mo.make = lower(regexp_replace(c.make, '^{_WS}+|{_WS}+$', '', 'g'))
  WHERE quarter IS NOT NULL
)
SELECT quarter, origin, count(*)::BIGINT AS auctions,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY quarter) AS share
FROM o GROUP BY quarter, origin
"""

SELLER_MIX_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN contains(lower(COALESCE(seller_type, '')), 'dealer') THEN 'Dealer'
                 WHEN contains(lower(COALESCE(seller_type, '')), 'private') THEN 'Private'
                 ELSE 'Unknown' END AS seller
  FROM ({clean_sql()}) x WHERE data_source = 'BAT' AND quarter IS NOT NULL
)
SELECT quarter, seller, count(*)::BIGINT AS auctions,
       avg(sale_amount_numeric) FILTER (WHERE sale_amount_numeric > 0)::DOUBLE AS mean_price
FROM c GROUP BY quarter, seller
"""

MEDIAN_PRICE_BY_MODEL_QUARTER_SQL = f"""
SELECT model, quarter, count(*)::BIGINT AS priced, median(sale_amount_numeric::DOUBLE) AS median_price
FROM ({clean_sql()}) c WHERE quarter IS NOT NULL AND sale_amount_numeric > 0 GROUP BY model, quarter
"""

MODEL_VARIANTS_SQL = f"""
WITH raw AS (
  SELECT {_nz('model')} AS raw FROM bat_listings
  UNION ALL SELECT {_nz('model')} FROM cnb_listings
),
t AS (
  SELECT lower(regexp_replace(regexp_replace(raw, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')) AS norm,
         raw, count(*) AS n
  FROM raw WHERE raw IS NOT NULL GROUP BY 1, 2
)
SELECT norm, count(*)::BIGINT AS variants, sum(n)::BIGINT AS rows,
       (array_agg(raw ORDER BY n DESC, raw))[1] AS top_text
FROM t GROUP BY norm HAVING count(*) >= 2
"""

BIDS_PER_VIEW_BY_MAKE_QUARTER_SQL = f"""
SELECT make, quarter, count(*)::BIGINT AS auctions, sum(bids_numeric)::BIGINT AS bids,
       sum(views_numeric)::BIGINT AS views,
       CASE WHEN sum(views_numeric) > 0 THEN 1000.0 * sum(bids_numeric) / sum(views_numeric) END AS bids_per_k_views
FROM ({clean_sql()}) c WHERE quarter IS NOT NULL AND make IS NOT NULL GROUP BY make, quarter
"""

DEALER_PREMIUM_BY_MAKE_SQL = f"""
WITH c AS (
  SELECT make, quarter, sale_amount_numeric::DOUBLE AS price,
         CASE WHEN contains(lower(COALESCE(seller_type, '')), 'dealer') THEN 'Dealer'
              WHEN contains(lower(COALESCE(seller_type, '')), 'private') THEN 'Private'
              ELSE 'Unknown' END AS seller
  FROM ({clean_sql()}) x
  WHERE data_source = 'BAT' AND quarter IS NOT NULL AND make IS NOT NULL AND sale_amount_numeric > 0
    AND lower(regexp_replace(sale_type, '^{_WS}+|{_WS}+$', '', 'g')) = 'sold'
)
SELECT make, quarter,
       count(*) FILTER (WHERE seller = 'Dealer')::BIGINT AS dealer_sales,
       count(*) FILTER (WHERE seller = 'Private')::BIGINT AS private_sales,
       avg(price) FILTER (WHERE seller = 'Dealer') AS dealer_mean,
       avg(price) FILTER (WHERE seller = 'Private') AS private_mean,
       avg(price) FILTER (WHERE seller = 'Dealer') / avg(price) FILTER (WHERE seller = 'Private') - 1.0 AS premium
FROM c GROUP BY make, quarter
"""

PRICE_MOMENTUM_BY_MODEL_SQL = f"""
SELECT model, quarter, priced, median_price,
       median_price - lag(median_price) OVER (PARTITION BY model ORDER BY quarter) AS price_change
FROM ({MEDIAN_PRICE_BY_MODEL_QUARTER_SQL}) m
"""
