"""Licences, periodic runs and hard negatives against brute force, on rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from auctionlens.llm import hard_negatives, licences, periodic_runs

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)


def placed(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return len(words), [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


def test_all_places_of_licence_names_are_found(spark):
    pick = random.Random(3)
    parts = ["GNU", "general", "Public", "license", "MIT", "cc", "BY", "Apache", "é", "gnu GENERAL public-License", "\n", "ßcc by", "CC BY-NC 4.0"]
    texts = [None, "", " .;", "license " * 3000 + "mit license"] + ["".join(pick.choice(parts) + pick.choice(" _-\x00") for _ in range(pick.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i // 2, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, matches string")
    found = licences.licence_matches(docs)
    got = sorted((r.doc_id, r.n_words, sorted((m.licence, m.first_word) for m in r.matches if m.licence < len(licences.NAMES))) for r in found.collect())
    want = []
    for i, text in enumerate(texts):
        each = [(number, place) for number, name in enumerate(licences.NAMES) for place in placed(text, name.text.split())[1]]
        want.append((i // 2, placed(text, ["x"])[0], sorted(each)))
    assert got == sorted(want)
    assert licences.licence_matches(docs.limit(0)).count() == 0


def test_changed_notices_are_found_if_their_key_phrases_stay(spark):
    other = " ".join(f"word{i}" for i in range(50))
    texts = [f"{other} {MIT} {other}", MIT.replace("this software", "this small software"), MIT.replace("hereby granted", "now granted"), MIT[:60], f"{other} {MIT[:-30]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.first_word) for m in r.matches] for r in licences.licence_matches(docs).collect()}
    # An added word leaves the notice's beginning uncertain by as much.
    assert found == {0: [("mit", 50)], 1: [("mit", 1)], 2: [], 3: [], 4: []}


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_all_runs_of_made_up_texts_are_found():
    pick = random.Random(8)
    texts = [[], ["one"], ["a"] * 300, ["a", "b"] * 70 + ["b", "a"] * 70]
    for _ in range(250):
        words, few = [], pick.choice([1, 2, 3, 40])
        while len(words) < pick.choice([20, 100, 300]):
            block = [str(pick.randrange(few)) for _ in range(pick.choice([1, 3, 17, 40, 70]))] * pick.choice([1, 2, 3, 9])
            words += block[: len(block) - pick.choice([0, 0, 1])] or block
        texts.append(words)
    runs, collapsed = periodic_runs.find_runs([" ".join(words).encode() for words in texts])
    for words, found, text in zip(texts, runs, collapsed):
        want = runs_by_definition(words)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert list(map(tuple, found.tolist())) == want
        assert text.decode() == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_of_odd_rows(spark):
    long = "é " * 40_000 + "x"
    docs = spark.createDataFrame([(None, "a b  " * 8), (1, None), (2, ""), (2, ""), (3, long)], "doc_id long, text string").selectExpr("*", "1 as runs")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(rows) == 4 and rows[1].n_runs == 0 and rows[1].start is None and rows[1].runs_sha256 == rows[1].collapsed_sha256
    assert (rows[None].start, rows[None].length, rows[None].period, rows[None].exponent_milli) == (0, 16, 2, 8000)
    assert (rows[3].length, rows[3].period) == (40_000, 1)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_hard_negatives_match_brute_force(spark, spread):
    pick = np.random.default_rng(6)
    centres = pick.standard_normal((6, 8))
    labels = pick.choice(6, 900, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1])
    vectors = (centres[pick.integers(0, 6, 900)] + spread * pick.standard_normal((900, 8))).astype(np.float32)
    vectors[200:260] = vectors[200]
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(None, [1.0] * 8, 1), (1000, None, 1), (1001, [1.0] * 8, None), (1002, [float("nan")] * 8, 1), (1003, [None] * 8, 1), (1004, [1e9] * 8, 1), (40, vectors[40].tolist(), int(labels[40])), (1005, [2.0], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "'own' as cell")
    found = sorted(map(tuple, hard_negatives.hard_negatives(table, "vec_id % 40 = 0").collect()))
    taking_part = rows + [odd[-2], odd[-1]]
    whole = np.zeros((len(taking_part), 8), np.int64)
    for at, (_, vector, _) in enumerate(taking_part):
        whole[at, : len(vector)] = np.floor(256 * np.array(vector, np.float64))
    ids, labels = (np.array([row[i] for row in taking_part]) for i in (0, 2))
    want = []
    for anchor in range(0, 900, 40):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and ids[i] != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]][:10]
            want += [(anchor, ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fits, 1)]
    assert found == sorted(tuple(map(int, row)) for row in want)
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id % 40 = 0").count() == 0


def test_trees_leave_siblings_out():
    """Vectors in tight groups: most need not be compared, and the best are still found."""
    pick = np.random.default_rng(2)
    vectors = np.floor(256 * (3 * pick.standard_normal((40, 6))[pick.integers(0, 40, 8000)] + 0.05 * pick.standard_normal((8000, 6))))
    labels = np.zeros(8000, np.int64)
    tree = hard_negatives.HyperplaneTree(np.arange(8000), labels, vectors, float((vectors**2).sum(axis=1).max()))
    asked = hard_negatives.Queries(np.arange(0, 8000, 80), labels[:100], vectors[::80], np.full(100, hard_negatives.NONE), np.full(100, -hard_negatives.NONE), True)
    query, ids, scores = tree.search(asked, 3)
    every = vectors[::80] @ vectors.T
    every[np.arange(100), np.arange(0, 8000, 80)] = -np.inf
    assert np.array_equal(scores.reshape(100, 3), np.sort(every, axis=1)[:, ::-1][:, :3])
    assert tree.compared < 0.5 * every.size
