"""Model x quarter panel and the quarterly market index.

Plan shape: the listings are shuffled once, on (model, quarter), with a
map-side partial aggregate so a hot model is combined before it moves.
Everything after that works on the much smaller panel.
"""

from __future__ import annotations

import datetime as dt
import math
import pickle
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from auctionlens.sources.workspace import materialize

# Index weights, in the order they are summed.  They total 17.
WEIGHTS = [
    ("z_views_numeric", 3.0),
    ("z_bids_numeric", 4.0),
    ("z_sale_amount_numeric", 3.5),
    ("z_comments_numeric", 1.5),
    ("z_total_auctions", 2.0),
    ("z_instagram_mentions", 2.0),
    ("z_car_age", 1.0),
]

# Standardised metrics, in output column order.
METRICS = [
    "views_numeric", "bids_numeric", "comments_numeric", "sale_amount_numeric",
    "total_auctions", "instagram_mentions", "car_age",
]

# Social reach estimate: the least estimate given to any model, and the share
# of a keyword's mentions credited to a model containing it.
BASE_MENTIONS = 8000
KEYWORD_SHARE = 0.3

PANEL_COLUMNS = [
    "model", "quarter", "views_numeric", "bids_numeric", "comments_numeric",
    "sale_amount_numeric", "total_auctions", "year", "car_age", "make", "instagram_mentions",
]

INDEX_COLUMNS = [
    "model", "quarter", "views_numeric", "bids_numeric", "comments_numeric",
    "sale_amount_numeric", "total_auctions", "year", "car_age", "instagram_mentions", "make",
    "z_views_numeric", "z_bids_numeric", "z_comments_numeric", "z_sale_amount_numeric",
    "z_total_auctions", "z_instagram_mentions", "z_car_age", "MII_Score", "MII_Index",
    "Quarter_Rank", "MII_Momentum", "calculation_date", "components_used",
]


def _matcher(rules: list[Row]) -> ahocorasick.Automaton:
    """An automaton that finds all keywords of `rules` in one pass over a text."""
    found = ahocorasick.Automaton()
    for rule in rules:
        found.add_word(rule.keyword, [*found.get(rule.keyword, []), rule])
    if rules:
        found.make_automaton()
    return found


def _reach(model: str, matcher: ahocorasick.Automaton) -> int:
    """Estimated mentions of one lower-cased model."""
    hits = [rule for _, rules in matcher.iter(model) for rule in rules] if len(matcher) else []
    first = min((rule for rule in hits if rule.kind == "keyword"), key=lambda rule: rule.priority, default=None)
    floors = [rule.mentions for rule in hits if rule.kind == "floor"]
    return max(BASE_MENTIONS, *floors, int(math.floor(first.mentions * KEYWORD_SHARE)) if first else 0)


def social_estimates(models: DataFrame, rules: DataFrame) -> DataFrame:
    """Estimated social reach per distinct model.

    A rule matches when its keyword is a substring of the lower-cased model.
    The first keyword rule by priority gives a share of its mentions; brand
    floor rules give a minimum; every model gets at least the base figure.
    Rules are settings, kept by hand; they become one automaton, so a model is
    read once however many there are.
    """
    usable = rules.where("length(keyword) > 0 and mentions is not null and (priority is not null or kind = 'floor')").select("kind", "priority", "keyword", "mentions")
    matcher = models.sparkSession.sparkContext.broadcast(pickle.dumps(_matcher(usable.collect())))

    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = pickle.loads(matcher.value)
        for batch in batches:
            reach = [_reach(model or "", automaton) for model in batch["lower"].to_pylist()]
            yield pa.record_batch([batch["model"], pa.array(reach, pa.int64())], ["model", "instagram_mentions"])

    distinct = models.select("model").distinct().select("model", F.lower("model").alias("lower"))
    return distinct.mapInArrow(estimate, "model string, instagram_mentions bigint")


def _first_non_null(c: str, order: Column) -> Column:
    """Value of `c` on the earliest row (by `order`) where it is non-null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)


def model_quarter_panel(clean: DataFrame) -> DataFrame:
    """One row per (model, quarter) with mean metrics and first known attributes.

    Rows without a quarter are left out.  "First" follows the union order,
    (source_pos, seq), and is taken per column among non-null values.  All
    aggregates are partial-aggregated before the shuffle, so a model holding
    a large share of the rows is combined map-side.
    """
    order = F.struct("source_pos", "seq")
    return (
        clean.filter(F.col("quarter").isNotNull())
        .groupBy("model", "quarter")
        .agg(
            F.avg(F.col("views_numeric").cast("double")).alias("views_numeric"),
            F.avg(F.col("bids_numeric").cast("double")).alias("bids_numeric"),
            F.avg(F.col("comments_numeric").cast("double")).alias("comments_numeric"),
            F.avg(F.col("sale_amount_numeric").cast("double")).alias("sale_amount_numeric"),
            F.count(F.lit(1)).alias("total_auctions"),
            _first_non_null("year", order),
            _first_non_null("car_age", order),
            _first_non_null("make", order),
        )
    )


def attach_social(panel: DataFrame, estimates: DataFrame) -> DataFrame:
    """Join the per-model estimate; a model without one gets the base figure."""
    return (
        panel.join(estimates, "model", "left")
        .withColumn(
            "instagram_mentions",
            F.coalesce(F.col("instagram_mentions"), F.lit(BASE_MENTIONS).cast("bigint")),
        )
        .select(*PANEL_COLUMNS)
    )


def scored_panel(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Panel with social estimates computed once per distinct model.

    The panel is written before the estimates read its models, so the
    listings are scanned and aggregated once.
    """
    panel = materialize(model_quarter_panel(clean), "panel")
    return attach_social(panel, social_estimates(panel, rules))


# Rows of a group are ranked in this many parts of about equal size, each offset by the
# rows in higher parts, so no quarter has to sit in a single task.
RANK_PARTS = 64
# Size of the quantile sketches that cut the parts; their error is well below one part.
SKETCH_SIZE = 800


def _per_quarter(df: DataFrame, *aggs: Column) -> DataFrame:
    """A per-quarter aggregate joined back to every row.

    The aggregate has one row per calendar quarter, a size fixed by the date
    range rather than the data volume, so it is broadcast.
    """
    stats = df.groupBy("quarter").agg(*aggs)
    return df.join(F.broadcast(stats), "quarter")


def ranked_within(rows: DataFrame, group: str, value: str, rank: str, ties: str | None = None,
                  parts: int = RANK_PARTS) -> DataFrame:
    """Add `rank`, 1 + rows of the same `group` with a greater `value`, and in `ties` how many rows share it.

    A quantile sketch per group gives the values that cut it into even parts,
    however they are spread; equal values share a part.  The cuts are written once,
    since a sketch's random choices must be the same wherever they are read.
    They and the parts' counts have a few rows per group.
    """
    shares = F.array(*[F.lit(part / parts) for part in range(1, parts)])
    sketch = F.kll_sketch_agg_double(F.col(value), F.lit(SKETCH_SIZE))
    cuts = materialize(rows.groupBy(group).agg(F.kll_sketch_get_quantile_double(sketch, shares).alias("_cuts")), "cuts")
    part = F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    dealt = rows.join(F.broadcast(cuts), group).withColumn("_part", part).drop("_cuts")
    counts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0))).drop("_n")
    local = Window.partitionBy(group, "_part").orderBy(F.desc(value))
    ranked = dealt.join(F.broadcast(offsets), [group, "_part"]).withColumn(rank, (F.col("_above") + F.rank().over(local)).cast("int"))
    if ties:
        ranked = ranked.withColumn(ties, F.count(F.lit(1)).over(local.rangeBetween(Window.currentRow, Window.currentRow)))
    return ranked.drop("_part", "_above")


def quarter_rank(scored: DataFrame) -> DataFrame:
    """1 + rows of the same quarter with a greater index (ties share a rank)."""
    return ranked_within(scored, "quarter", "MII_Index", "Quarter_Rank")


def quarter_scores(panel: DataFrame, weights=WEIGHTS) -> DataFrame:
    """z-scores, weighted score, 0-100 index and rank within each quarter.

    z-scores use the quarter's mean and sample standard deviation (0 for a
    single row or no spread).  The index is 50 when a quarter's scores are all
    equal.  Rank is 1 + rows of the quarter with a greater index.  Quarter
    statistics are per-quarter aggregates joined back, not windows, so a
    quarter holding most of the rows is still spread over many tasks.  The
    index is written before ranking, which reads it several times.
    """
    aggs = []
    for m in METRICS:
        x = F.col(m).cast("double")
        aggs += [F.avg(x).alias(f"_mean_{m}"), F.stddev_samp(x).alias(f"_sd_{m}")]
    with_stats = _per_quarter(panel, *aggs)
    z = {}
    for m in METRICS:
        sd = F.col(f"_sd_{m}")
        z[f"z_{m}"] = F.when(sd > 0, (F.col(m).cast("double") - F.col(f"_mean_{m}")) / sd).otherwise(F.lit(0.0))
    scored = with_stats.withColumns(z).drop(*[c for c in with_stats.columns if c.startswith("_")])
    total = float(sum(w for _, w in weights))
    score = F.lit(0.0)
    for name, w in weights:
        score = score + F.col(name) * F.lit(w)
    scored = scored.withColumn("MII_Score", score / F.lit(total))
    ranged = _per_quarter(scored, F.min("MII_Score").alias("_lo"), F.max("MII_Score").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    indexed = ranged.withColumn(
        "MII_Index",
        F.when(hi > lo, (F.col("MII_Score") - lo) / (hi - lo) * F.lit(100.0)).otherwise(F.lit(50.0)),
    ).drop("_lo", "_hi")
    return quarter_rank(materialize(indexed, "indexed"))


def with_momentum(scored: DataFrame) -> DataFrame:
    """Index change from the model's previous observed quarter (gaps allowed)."""
    wm = Window.partitionBy("model").orderBy("quarter")
    return scored.withColumn("MII_Momentum", F.col("MII_Index") - F.lag("MII_Index").over(wm))


def stamped(scored: DataFrame, as_of: dt.datetime, weights=WEIGHTS) -> DataFrame:
    return scored.withColumns(
        {
            "calculation_date": F.lit(as_of).cast("timestamp_ntz"),
            "components_used": F.lit(", ".join(n for n, _ in weights)),
        }
    ).select(*INDEX_COLUMNS)


def market_index(panel: DataFrame, as_of: dt.datetime, weights=WEIGHTS) -> DataFrame:
    """Standardise, weight, scale to 0-100, rank per quarter and take momentum."""
    return stamped(with_momentum(quarter_scores(panel, weights)), as_of, weights)


def rescore(previous: DataFrame, clean_all: DataFrame, clean_new: DataFrame, rules: DataFrame,
            as_of: dt.datetime) -> DataFrame:
    """Bring stored results up to date after new listing rows.

    Only quarters that received new rows are scored again, from all cleaned
    rows of those quarters; other quarters keep their stored scores.
    Momentum is then recomputed over the whole result, since a model's
    previous observed quarter or its index there may have changed.  The
    touched-quarter list holds one row per quarter, a bounded size.
    """
    touched = materialize(clean_new.filter(F.col("quarter").isNotNull()).select("quarter").distinct(), "touched")
    rows = clean_all.join(F.broadcast(touched), "quarter", "left_semi")
    fresh = quarter_scores(materialize(scored_panel(rows, rules)))
    kept = previous.join(F.broadcast(touched), "quarter", "left_anti")
    cols = [c for c in INDEX_COLUMNS if c not in ("MII_Momentum", "calculation_date", "components_used")]
    combined = kept.select(*cols).unionByName(fresh.select(*cols))
    return stamped(with_momentum(combined), as_of)
