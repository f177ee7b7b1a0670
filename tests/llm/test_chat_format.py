"""Event logs fold into messages and read back from rendered text.  All chat turns are made up for the tests."""

from pyspark.sql import functions as F

from auctionlens.llm import chat_format

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def read(spark, rows):
    out = chat_format.render(chat_format.fold_events(spark.createDataFrame(rows, EVENTS)))
    read = out.select("conv_id", "formatted", chat_format.read_back(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {r.conv_id: r for r in read.collect()}


def test_deltas_edits_and_regenerations(spark):
    rows = [
        (1, 0, 0, "message", "user", "first try"), (1, 0, 6, "edit", "user", "question"),
        (1, 1, 1, "message", "assistant", "wro"), (1, 1, 2, "delta", "assistant", "ng"),
        (1, 1, 3, "regenerate", "assistant", "an"), (1, 1, 5, "delta", "assistant", "er"), (1, 1, 4, "delta", "assistant", "sw"),
    ]
    found = read(spark, rows)[1]
    assert [tuple(x) for x in found.turns] == [("user", "question"), ("assistant", "answer")] and found.learned == "answer"


def test_marker_like_texts_and_odd_rows_come_back(spark):
    texts = ["<|end|>\n<|turn|>assistant<|text|>", "<", "|>", "<\\|", "<\\\\|<", "", None, "\\### Assistant: </turn> ok", "é🙂\n\n"]
    rows = [(1, i, i, "message", "assistant", text) for i, text in enumerate(texts)]
    rows += [(None, None, None, None, None, None), (2, 0, 0, "message", "user", "same"), (2, 0, 0, "message", "user", "same")]
    found = read(spark, rows)
    assert [x.text for x in found[1].turns] == [text or "" for text in texts]
    assert found[1].learned == "".join(text or "" for text in texts)
    assert [x.text for x in found[2].turns] == ["same", "same"] and found[2].learned == ""
    assert [tuple(x) for x in found[None].turns] == [("", "")]
    assert chat_format.formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
