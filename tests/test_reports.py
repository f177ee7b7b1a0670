"""Leaderboard text and latest-quarter reports on hand-made results."""

from auctionlens.operators import reports

COLS = ("model string, quarter string, MII_Index double, MII_Score double, views_numeric double, "
        "bids_numeric double, Quarter_Rank int, MII_Momentum double, make string, total_auctions bigint")


def results(spark):
    long_name = "A" * 36
    rows = [
        (long_name, "2024Q2", 100.0, 1.0, 12345.5, 22.4, 1, 29.25, "Mk", 3),
        ("Beta", "2024Q2", 62.95, 0.5, 999.4, None, 2, -9.2, "Mk", 1),
        ("Gamma", "2024Q2", 62.95, 0.5, 10.0, 1.0, 2, None, None, 1),
        ("Beta", "2024Q1", 72.15, 0.7, 1.0, 1.0, 1, None, "Mk", 2),
    ]
    return spark.createDataFrame(rows, COLS)


def test_display_text(spark):
    r = results(spark)
    rows = {(x["board"], x["position"]): x for x in
            reports.leaderboard_display(reports.top_models(r), reports.top_gainers(r)).collect()}
    first = rows[("models", 1)]
    assert first["model_text"] == "A" * 33 + ".." and first["index_text"] == "100.0"
    assert first["views_text"] == "12,346" and first["bids_text"] == "22" and first["momentum_text"] is None
    assert rows[("models", 2)]["bids_text"] == "N/A" and rows[("models", 2)]["index_text"] == "63.0"
    assert rows[("gainers", 1)]["momentum_text"] == "+29.3" and rows[("gainers", 1)]["model_text"] == "A" * 36
    assert rows[("gainers", 2)]["momentum_text"] == "-9.2" and rows[("gainers", 2)]["views_text"] is None
    assert ("gainers", 3) not in rows


def test_latest_quarter_reports(spark):
    r = results(spark)
    top = [(x["position"], x["model"]) for x in reports.top_models(r).orderBy("position").collect()]
    assert top == [(1, "A" * 36), (2, "Beta"), (3, "Gamma")]
    stats = {x["make"]: (x["MII_Index"], x["models"]) for x in reports.make_stats(r).collect()}
    assert stats == {"Mk": (81.475, 2)}
    summary = reports.result_summary(r).first()
    assert (summary["models"], summary["auctions"], summary["latest_quarter"]) == (3, 7, "2024Q2")
    leaders = sorted((x["quarter"], x["model"]) for x in reports.quarter_leaders(r).collect())
    assert leaders == [("2024Q1", "Beta"), ("2024Q2", "A" * 36)]
