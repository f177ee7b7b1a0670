"""The corpus pipeline on a small corpus made up for the tests."""

import random
import tempfile

import corpus_pipeline

DOCS = "doc_id long, source string, lang string, text string, n_chars long, ids string"
LINE = "all rights reserved by the owners of this made up site"


def folder(spark, docs, labels, benchmark):
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_out_what_they_name_and_keep_the_rest(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefghijklmnop", k=5)) for _ in range(400)]
    texts = {i: " ".join(pick.choices(words, k=60)) for i in range(100)}
    texts |= {i: " ".join(pick.choices(["$$$", "%%%%", "!!!", "####"], k=60)) for i in range(100, 150)}
    passage = " ".join(pick.choices(words, k=30))
    texts[20] = texts[10]
    texts[30] += " " + passage
    for i in range(40, 46):
        texts[i] += "\n" + LINE
    docs = [(i, "web", None, text, len(text), "own column") for i, text in texts.items()]
    root = folder(spark, docs, [(i, int(i < 100)) for i in texts if i % 3], [(1, passage), (2, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(rows) == set(range(100)) - {20, 30}
    assert all(r.restored and r.n_tokens == len(r.ids) > 0 for r in rows.values())
    again = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        again = stage(spark, again, root)
        assert again.columns == [c.split()[0] for c in DOCS.split(", ")]
    lines = corpus_pipeline.without_repeated_lines(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    assert [r.doc_id for r in lines.where(lines.text.contains(LINE)).collect()] == [45]
    assert lines.where("n_chars <> length(text)").count() == 0


def test_odd_rows_pass_through_every_stage(spark):
    long = " ".join(f"word{i}" for i in range(30_000))
    docs = [(None, None, None, None, None, None), (1, "web", "en", "", 0, None), (2, "web", "en", long, len(long), None), (2, "web", "en", long, len(long), None)]
    rows = corpus_pipeline.run(spark, folder(spark, docs, [], [])).collect()
    # Texts without words are one group, which its only id names; a repeated row has one id and stays whole.
    assert sorted(r.doc_id for r in rows) == [1, 2, 2] and all(r.restored for r in rows)
    assert corpus_pipeline.run(spark, folder(spark, [], [], [])).count() == 0
