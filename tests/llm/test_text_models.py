"""Quality, language and language models on small texts made up for the tests."""

import gc
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auctionlens.llm import attention, language_id, language_model, quality
from auctionlens.llm.bpe import RANK_FILE, read_ranks
from auctionlens.llm.words import index_words, pack, sums, unpack

COLORS, JUNK = "red green blue amber teal".split(), "$$$ %%% |||| !!! ###".split()


def made_up(words, count, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(5, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_words_sums_and_packing():
    index = index_words([b"a b a", b"", b"B  a"], lower=True)
    assert index.words == [b"a", b"b"] and index.lengths.tolist() == [3, 0, 2]
    assert sums(np.array([1, 2, 4, 8, 16]), index.lengths).tolist() == [7, 0, 24]
    values = np.array([1, -5, 2**40])
    assert unpack(pack(values), np.int64).tolist() == values.tolist()


def test_numbered_words_do_not_stay_in_memory():
    gc.collect()
    gc.disable()
    try:
        index_words([b"a b a", b"c"])
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_words_are_numbered_as_they_come_up():
    # Texts made up for the test, one of them not UTF-8.
    texts = [b"", b" \t", b"b A\x0bb\x0c", "\u00c4 a\u00a0b \u00a0".encode(), b"\xff\xfe A", b"x\x1cy\r\nB"]
    for lower in (False, True):
        for some in (texts, texts[2:], []):
            expected = [[*(text.lower() if lower else text).split(), b""] for text in some]
            index = index_words(some, lower=lower, end=b"")
            assert index.words == list(dict.fromkeys(word for words in expected for word in words))
            assert [index.words[i] for i in index.ids] == [word for words in expected for word in words]
            assert index.lengths.tolist() == list(map(len, expected))
            plain = index_words(iter(some), lower=lower)
            assert [plain.words[i] for i in plain.ids] == [word for words in expected for word in words if word]


def test_words_are_encoded_together_as_each_would_be_alone(ranks, monkeypatch):
    encoding, calls = language_model._subwords(ranks), []

    class Counted:
        def __getattr__(self, name):
            if name.startswith("encode"):
                calls.append(name)
            return getattr(encoding, name)

    # Words made up for the test: white space other than ASCII's, marks, digits, an end and bytes that are not UTF-8.
    odd = ["\u00a0", "a\u00a0", "\u00a0b", "\u3000\u3000", "\x1c", "\x85x", "'s", "it's", "12ab", "<|endoftext|>", "\u4e2d\u6587", "e\u0301", "--"]
    words = [*(word.encode() for word in [*odd, *reversed(odd)]), b"", b"\xff\xfe", b"a\xc3", *(f"w{i}".encode() for i in range(500))]
    expected = [encoding.encode_ordinary(" " + word.decode("utf-8", "replace")) if word else [encoding.n_vocab] for word in words]
    monkeypatch.setattr(language_model, "_subwords", lambda _: Counted())
    ids, lengths = language_model.word_subwords(words, ranks)
    assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == [x for part in expected for x in part]
    assert len(calls) < 20
    assert [len(x) for x in language_model.word_subwords([], ranks)] == [0, 0]


def test_quality_separates_held_out_texts():
    good, bad = made_up(COLORS, 150, 1), made_up(JUNK, 50, 2)
    model = quality.train([x.encode() for x in good[:100] + bad[:30]], [1] * 100 + [0] * 30)
    assert (quality.score_texts([x.encode() for x in good[100:]], model) >= 0.7).all()
    assert (quality.score_texts([x.encode() for x in bad[30:]], model) < 0.7).all()
    repeated = quality.repeats(index_words([b"a a b", b"b a"]))
    assert repeated.tolist() == [1, 0]


def test_quality_of_odd_rows_and_clashing_names(spark):
    rows = [(1, "red green", "x"), (2, None, "y"), (3, "", "z"), (None, "blue", "w"), (1, "red green", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert quality.keep_good(docs.limit(0), model).count() == 0
    empty = quality.fit(docs, labels.limit(0))
    assert quality.score_texts([b"", b"any"], empty).tolist() == [0.5, 0.5]


def test_markup_decides_where_text_says_nothing(spark):
    model = language_id.train([b"red green blue", b"rouge vert bleu"], ["en", "fr"])
    pages = [(i, f"https://a.example.fr/{i}", '<html lang="fr"><p>rouge bleu</p>') for i in range(30)]
    pages += [(i, f"https://b.example.com/{i}", '<html lang="en"><p>red green</p>') for i in range(30, 60)]
    pages += [(90, "https://c.example.fr/", '<html lang="fr"><script>red</script>'), (91, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in language_id.identify(language_id.page_records(df), model).collect()}
    assert len(found) == 62 and found[90] == "fr" and found[0] == "fr" and found[30] == "en" and found[91] in ("en", "fr")


def test_a_rare_language_is_known(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 1000 = 7, 'fr', 'en') as lang", "if(id % 1000 = 7, 'rouge vert', 'red green') as text")
    model = language_id.fit(docs, max_sample=20)
    assert model.languages == ["en", "fr"]
    assert language_id.text_evidence([b"vert rouge", b"green red"], model).argmax(axis=1).tolist() == [1, 0]


def test_attention_model_is_a_distribution_and_learns():
    pick = np.random.default_rng(3)
    texts = [np.concatenate([np.tile(pick.permutation(4), 12), [5]]) for _ in range(60)]
    parts = [np.concatenate(texts[:25]), np.concatenate(texts[25:50])]

    def run_round(progress, model, number):
        return attention.average(attention.improve(progress, model, [part], number, passes=1000) for part in parts)

    model = attention.train(np.bincount(np.concatenate(parts), minlength=6), run_round)
    scorer = attention.Scorer(model)
    every = [scorer.log_probabilities(np.array([2, 3, last]), np.array([3]))[2] for last in range(6)]
    assert math.isclose(np.exp(every).sum(), 1, rel_tol=1e-4)
    lengths = np.array([len(x) for x in texts[50:]])
    together = scorer.log_probabilities(np.concatenate(texts[50:]), lengths)
    assert together.mean() > math.log(1 / 6) + 0.5
    alone = scorer.log_probabilities(texts[51], lengths[1:2])
    assert np.allclose(alone, together[lengths[0] : lengths[:2].sum()], atol=1e-4)


def test_scores_equal_a_plain_loop_over_positions():
    pick = np.random.default_rng(5)
    ids = pick.integers(0, 3000, 70)
    model = attention.untrained(np.bincount(ids, minlength=3001))
    w = {name: x.astype(float) + pick.normal(0, 0.1, x.shape) for name, x in model.weights.items()}
    model = model._replace(weights={name: x.astype(np.float32) for name, x in w.items()})
    head, step = attention.HEAD, attention.STRIDE

    def softmax(x):
        return np.exp(x - x.max()) / np.exp(x - x.max()).sum()

    expected = []
    for place, target in enumerate(ids):
        first = max(place // step * step - step, 0)
        before = [model.input_of[ids[i - 1] if i else -1] for i in range(first, place + 1)]
        own = w["embed"][before] @ w["own"] + w["own_bias"]
        look = softmax(own[:, head : 2 * head] @ own[-1, :head] / np.sqrt(head) + w["distance"][len(before) - 1 :: -1])
        hidden = np.append(np.tanh(own[-1, 3 * head :] + look @ own[:, 2 * head : 3 * head] @ w["context"]), 1)
        group, member = divmod(model.class_of[target], attention.MEMBERS)
        chance = softmax(hidden @ w["group"])[group] * softmax(hidden @ w["member"][group])[member]
        expected.append(math.log(chance) + model.log_share[target])
    assert np.allclose(attention.Scorer(model).log_probabilities(ids, np.array([len(ids)])), expected, atol=1e-3)


def test_gradients_equal_differences_of_the_loss():
    ids = np.random.default_rng(6).integers(0, 50, attention.WINDOW + 1)
    model = attention.untrained(np.bincount(ids, minlength=60))
    inputs, classes = model.input_of[ids[None, :-1]], model.class_of[ids[None, 1:]]
    grads = attention._gradients(model.weights, inputs, classes)

    def loss(weights):
        # A window's scores with all of it as context: each place looks back to the first.
        chosen = []
        for place in range(attention.WINDOW):
            own = weights["embed"][inputs[0, : place + 1]] @ weights["own"] + weights["own_bias"]
            q, k, v, h = np.split(own, [attention.HEAD, 2 * attention.HEAD, 3 * attention.HEAD], axis=1)
            look = np.exp(k @ q[-1] / np.sqrt(attention.HEAD) + weights["distance"][place::-1])
            hidden = np.append(np.tanh(h[-1] + look / look.sum() @ v @ weights["context"]), 1)
            group, member = divmod(classes[0, place], attention.MEMBERS)
            for odds, right in ((hidden @ weights["group"], group), (hidden @ weights["member"][group], member)):
                chosen.append(np.log(np.exp(odds).sum()) - odds[right])
        return sum(chosen)

    exact = {name: x.astype(float) for name, x in model.weights.items()}
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        up, down = ({**exact, name: exact[name].copy()} for _ in range(2))
        up[name][at] += 1e-4
        down[name][at] -= 1e-4
        assert math.isclose((loss(up) - loss(down)) / 2e-4, grad[at], rel_tol=0.01), name


def test_every_window_is_trained_on_once():
    ids = np.arange(attention.WINDOW * 1000) % 7
    model = attention.untrained(np.bincount(ids, minlength=8))
    progress = attention.beginning(model)
    done = [attention.improve(progress, model, [ids], number).windows for number in range(attention.ROUNDS)]
    assert sum(done) == 1000 and max(done) - min(done) <= 1


def test_model_learns_from_all_documents(spark, ranks):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id = 5, 'zebra quartz', 'red green') as text")
    parts = language_model.split_documents(docs.withColumn("held_out", F.lit(False)).repartition(3), ranks)
    model = language_model.fit(parts, ranks)
    ids, _ = language_model.word_subwords([b"zebra", b"quartz", b"red", b"green", b""], ranks)
    assert (model.class_of[ids] < attention.CLASSES).all()
    scorer = attention.Scorer(model)
    assert scorer.log_probabilities(ids[-3:], np.array([3])).mean() > math.log(0.9)


def test_word_counts_leave_held_out_documents_out(spark, ranks):
    rows = [(1, "Red red\tblue"), (2, "red green"), (3, None), (4, ""), (5, "red")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") == 2, ranks).collect()}
    counts = {"red": 3, "blue": 1, "": 4}
    for doc_id, words in {1: ["red", "red", "blue", ""], 2: ["red", "green", ""], 3: [""], 4: [""], 5: ["red", ""]}.items():
        row = found[doc_id]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (8 + 0.5 * 4)) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (doc_id == 2, len(words), 8)
        assert row.n_known == sum(w in counts for w in words) and math.isclose(row.base_score, base) and row.score < 0
    assert language_model.score_documents(docs.limit(0), F.lit(False), ranks).count() == 0
