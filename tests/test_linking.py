"""Linked names, even rank parts, the fact catalogue, runs of fetches and rule matching, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F
from auctionlens.operators.naming import linked_names
from auctionlens.operators.scoring import BASE_MENTIONS, ranked_within, social_estimates
from auctionlens.streaming.monitor import collection_runs, fetch_spans, joined_runs


def test_slips_and_reordered_names_share_a_group(spark):
    names = ["opel kadett gsi"] * 9 + ["Opel  Kadett GSI", "kadett opel gsi", "opel kadet gsi", "opel kadettt gsi", "opel kasett gsi", "gsi opel kadetx"]
    names += ["opel manta a"] * 6 + ["manta opel", "opel manta b"] + ["mazda 323"] * 9 + ["mazda 626", "", None, None]
    found = {r["name"]: r.group_id for r in linked_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert len({found[name] for name in names[:15]}) == 1
    assert found["manta opel"] == found["opel manta a"] == found["opel manta b"]
    assert len({found[name] for name in ("opel kadett gsi", "opel manta a", "mazda 323", "mazda 626", "", None)}) == 6


def test_ranks_of_bunched_values_are_right_and_parts_even(spark):
    pick = random.Random(4)
    rows = [(q, pick.choice([50.0, 50 + pick.random() * 1e-6, pick.uniform(0, 100)])) for q in "ab" for _ in range(3000)]
    ranked = ranked_within(spark.createDataFrame(rows, "quarter string, v double"), "quarter", "v", "rank", "ties")
    values = {q: sorted(v for p, v in rows if p == q) for q in "ab"}
    for r in ranked.collect():
        assert r["rank"] == 1 + sum(v > r.v for v in values[r.quarter][-r["rank"] - 1 :]) and r.ties == (values[r.quarter].count(r.v) if r.v == 50 else 1)


def test_runs_end_after_more_than_an_hour(spark):
    start = dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    times = [("a", start, None), ("a", start + hour, "x"), ("a", start + 2 * hour + dt.timedelta(microseconds=1), None), ("b", start + hour, None), ("b", start + hour, "x")]
    runs = collection_runs(spark.createDataFrame(times, "source string, fetched_at timestamp, error string")).collect()
    assert sorted((r.source, r.started - start, r.ended - start, r.pages, r.failed, r.failed_pct) for r in runs) == [
        ("a", 0 * hour, hour, 2, 1, 50.0), ("a", times[2][1] - start, times[2][1] - start, 1, 0, 0.0), ("b", hour, hour, 2, 1, 50.0)
    ]


def test_fetches_of_an_hour_are_counted_together(spark):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    times = sorted(start + dt.timedelta(seconds=pick.choice([0, 40_000]) + pick.randrange(9_000)) for _ in range(2000))
    spans = fetch_spans(spark.createDataFrame([("a", t, None) for t in times], "source string, fetched_at timestamp, error string"))
    assert spans.count() <= 7
    later = next(i for i in range(1, 2000) if times[i] - times[i - 1] > dt.timedelta(hours=1))
    expected = [(times[0], times[later - 1], later), (times[later], times[-1], 2000 - later)]
    assert sorted((r.started, r.ended, r.pages) for r in joined_runs(spans).collect()) == expected


def test_rules_match_as_by_trying_each(spark):
    pick = random.Random(2)
    rules = [(pick.choice(["keyword", "floor"]), i, "".join(pick.choices("abé ", k=pick.randint(0, 3))), pick.randrange(90_000)) for i in range(60)]
    models = ["".join(pick.choices("ABÉ ab", k=pick.randint(0, 9))) for _ in range(200)]
    found = social_estimates(spark.createDataFrame([(m,) for m in models], "model string"), spark.createDataFrame(rules, "kind string, priority int, keyword string, mentions long"))
    for r in found.collect():
        hits = [rule for rule in rules if rule[2] and rule[2] in r.model.lower()]
        first = min((rule for rule in hits if rule[0] == "keyword"), key=lambda rule: rule[1], default=(0, 0, 0, 0))
        assert r.instagram_mentions == max([BASE_MENTIONS, int(first[3] * 0.3), *(rule[3] for rule in hits if rule[0] == "floor")])
    assert found.count() == len(set(models))
