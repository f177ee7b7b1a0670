"""Dedup, decontamination, sharding and search against brute force, on rows made up for the tests."""

import random

import numpy as np
import pytest

from auctionlens.llm import bpe, components, decontamination, line_dedup, neighbours, sharding, simhash
from auctionlens.llm.cuckoo import CuckooFilter

LINE = "this line is long enough to be counted as a repeated one"


def grouped(pairs, nodes):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in nodes}


def test_cuckoo_filter_finds_all_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    cuckoo = CuckooFilter.sized(2000)
    assert cuckoo.add(keys[:2000]) and cuckoo.find(keys[:2000]).all() and cuckoo.find(keys[2000:]).mean() < 0.01
    cuckoo.remove(keys[:1000])
    assert cuckoo.find(keys[1000:2000]).all() and cuckoo.find(keys[:1000]).mean() < 0.01


def test_removing_documents_undoes_adding_them(spark):
    def docs(ids):
        return spark.createDataFrame([(i, f"{LINE.upper()} \nown {i}\n {LINE}") for i in ids], "doc_id long, text string")

    def kept(index, ids):
        return {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs(ids), index).collect()}

    first = line_dedup.add_documents(docs(range(4)))
    assert all(dropped == 0 for _, dropped in kept(first, range(4)).values())
    both = line_dedup.add_documents(docs(range(4, 7)), first)
    found = kept(both, range(7))
    assert found[6][1] == 0 and all(found[i] == (f"own {i}", 2) for i in range(6))
    less = line_dedup.remove_documents(both, spark.createDataFrame([(6,)], "doc_id long"))
    found = kept(less, range(6))
    assert found[5][1] == 0 and found[4] == ("own 4", 2)
    back = line_dedup.remove_documents(less, spark.createDataFrame([(4,), (5,)], "doc_id long"))
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, first.counts.collect()))
    assert all(dropped == 0 for _, dropped in kept(back, range(4)).values())


def test_lines_of_odd_rows(spark):
    rows = [(None, LINE), (1, None), (2, ""), (3, f"{LINE}\n\n"), *[(i, LINE) for i in range(4, 8)]]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_lines string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, line_dedup.add_documents(docs)).collect()}
    assert found == {None: ("", 1, 1), 1: ("", 1, 0), 2: ("", 1, 0), 3: ("\n", 3, 1), 4: ("", 1, 1), 5: ("", 1, 1), 6: ("", 1, 1), 7: (LINE, 1, 0)}
    assert line_dedup.drop_repeated_lines(docs.limit(0), line_dedup.add_documents(docs.limit(0))).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, max_bits):
    pick = random.Random(5)
    prints = {0, -1, 1, -(2**63)}
    for _ in range(40):
        near = pick.getrandbits(64) - 2**63
        for _ in range(pick.randint(1, 12)):
            prints.add(near)
            near ^= (1 << pick.randrange(63)) if pick.random() < 0.6 else (1 << pick.randrange(63)) | (1 << pick.randrange(63))
    df = spark.createDataFrame([(x,) for x in prints], "print long")
    found = grouped([(r["print"], r.hub) for r in simhash.links(df, max_bits).collect()], prints)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert found == grouped(close, prints)


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {x: root for x, root in grouped(pairs, {x for pair in pairs for x in pair}).items() if x != root}


def test_near_copies_of_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, " \t"), (4, "one two"), (8, "ONE  two"), (None, "one two"), (8, "ONE  two")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.component_id) for r in found.collect())
    assert got == [(0, 4), (3, 3), (4, 4), (5, 3), (8, 4), (8, 4), (9, 3)]


def test_passages_with_replaced_words_are_found(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghijkl", k=6)) for _ in range(4000)]
    item = words[:40]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [words[50:90] + item + words[90:99], words[100:150] + changed, words[200:300], item[:9] + words[300:400], None, []]
    docs = spark.createDataFrame([(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_word, r.end_word) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found.keys() == {0, 1} and found[0] == (7, 40, 80)
    assert [r.doc_id for r in decontamination.keep_clean(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == 6


def test_copies_with_a_fifth_of_the_words_replaced_are_found(spark):
    """Words and copies are made up for the test."""
    words = [f"w{i}" for i in range(1000)]
    replaced = [(15, {12}), (15, {11}), (15, {10}), (13, {12}), (15, {0, 13, 14}), *((n, set(range(4, n, 5))) for n in (20, 38, 59))]
    items = [(i, [f"i{i}x{j}" for j in range(n)]) for i, (n, _) in enumerate(replaced)]
    copies = [words[:50] + ["other" if j in replaced[i][1] else w for j, w in enumerate(item)] + words[50:90] for i, item in items]
    # Eleven words in a row from the middle of an item are too few, whatever stands beside them.
    copies.append(words[:50] + items[-1][1][20:31] + words[50:90])
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(copies)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(i, i) for i, _ in items}


def test_shards_are_even_and_moves_are_few(spark):
    docs = spark.range(1003).selectExpr("id as doc_id", "cast(null as string) as text")

    def placed(shards):
        return {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, shards).collect()}

    now, grown = placed(8), placed(9)
    for count, where in ((8, now), (9, grown)):
        slots = sorted(where.values())
        sizes = [sum(s == shard for s, _ in slots) for shard in range(count)]
        assert max(sizes) - min(sizes) <= 1 and slots == [(s, i) for s in range(count) for i in range(sizes[s])]
    assert sum(now[i][0] != grown[i][0] for i in now) < 500


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(4)
    vectors = pick.standard_normal((600, 12)) * pick.uniform(0.5, 2, (600, 1))
    vectors[100:130] = vectors[100]
    rows = [(i, row.tolist()) for i, row in enumerate(vectors)] + [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [1.0]), (704, [None] * 12)]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(usable, usable.where("vec_id % 20 = 0"), 10).collect()
    single = vectors.astype(np.float32).astype(float)
    hits = 0
    for query in range(0, 600, 20):
        scores = (single * single[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        hits += len(set(best) & set(got))
        if query == 100:
            assert got == best
    assert len(found) == 300 and hits >= 270


def test_codec_on_odd_texts():
    import os

    import tiktoken

    codec = bpe.Codec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))
    right = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ids, special_tokens={})
    texts = ["", "a" * 700, "ab" * 300 + " ab", "\x00\x1c x\x85  \n\n x", "日本語テキスト" * 20, "🙂🙂 é ½ Ⅷ ²", "".join(map(chr, range(0x500))), " " * 300, "<|endoftext|> don't", "the the"]
    found = codec.encode(texts)
    assert [x.tolist() for x in found] == [right.encode_ordinary(text) for text in texts]
    assert codec.decode(found) == [text.encode() for text in texts]
    assert [x.tolist() for x in codec.encode(texts)] == [x.tolist() for x in found]


def test_token_columns_replace_clashing_ones(spark):
    import os

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    docs = spark.createDataFrame([(1, "héllo wörld", "x"), (2, None, "y")], "doc_id long, text string, ids string")
    rows = bpe.encode_and_decode(docs, ranks).orderBy("doc_id").collect()
    assert bytes(rows[0].decoded).decode() == "héllo wörld" and rows[1].ids == [] and bytes(rows[1].decoded) == b""
    assert bpe.encode_and_decode(docs.limit(0), ranks).count() == 0
