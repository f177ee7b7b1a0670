"""Versioned tables, history loading and CSV exchange."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from auctionlens.plans import publishing
from auctionlens.plans.scoring import AS_OF, scored
from auctionlens.sources import csv_files
from auctionlens.sources.store import VersionedTable, load_first_existing, read_history
from auctionlens.sources.tables import CNB_SCHEMA, Tables


def scratch():
    return tempfile.mkdtemp(prefix="auctionlens-store-")


def test_versions_are_immutable_and_replays_do_nothing(spark):
    table = VersionedTable(spark, f"{scratch()}/t")
    table.write(spark.createDataFrame([(1,)], "x int"), "20250101_0000")
    table.write(spark.createDataFrame([(2,)], "x int"), "20250101_0000")
    assert [r.x for r in table.read().collect()] == [1]
    table.write(spark.createDataFrame([(3,)], "x int"), "20250102_0000")
    assert [r.x for r in table.read().collect()] == [3]
    assert [r.x for r in table.read("20250101_0000").collect()] == [1]


def test_incomplete_version_is_invisible(spark):
    root = f"{scratch()}/t"
    table = VersionedTable(spark, root)
    table.write(spark.createDataFrame([(1,)], "x int"), "20250101_0000")
    os.makedirs(f"{root}/v_20250102_0000/_temporary")
    assert table.current() == "20250101_0000"


def test_history_missing_is_empty_but_broken_raises(spark):
    base = scratch()
    empty = read_history(spark, f"{base}/none", CNB_SCHEMA)
    assert empty.count() == 0 and empty.schema == CNB_SCHEMA
    broken = f"{base}/broken"
    os.makedirs(broken)
    with open(f"{broken}/part-0.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_history(spark, broken, CNB_SCHEMA).collect()
    assert load_first_existing(spark, [f"{base}/none", f"{base}/none2"]) is None


def test_csv_round_trip_is_exact(spark):
    # Made-up cells covering quoting, newlines, padding, Unicode, empty and null.
    rows = [(1, 'say "hi", ok', "a\nb", "  pad  ", "Škoda Citroën", "", None),
            (2, "NA", "nan", "N/A", "None", "x", "")]
    df = spark.createDataFrame(rows, "seq bigint, a string, b string, c string, d string, e string, f string")
    path = f"{scratch()}/out.csv"
    csv_files.write_listings_csv(df, path)
    back = csv_files.read_csv_text(spark, path).orderBy(F.col("seq").cast("int")).collect()
    assert [tuple(r) for r in back] == [tuple(str(v) if isinstance(v, int) else v for v in r) for r in rows]
    imported = csv_files.read_listings_csv(spark, path, "BAT").orderBy(F.col("seq").cast("int")).collect()
    assert imported[1]["a"] is None and imported[1]["b"] is None and imported[0]["e"] is None
    assert imported[0]["c"] == "  pad  " and imported[0]["data_source"] == "BAT"


def test_csv_layouts_match_by_header(spark):
    base = scratch()
    csv_files.write_listings_csv(spark.createDataFrame([(1, "m1", "2001")], "seq bigint, model string, year string"),
                                 f"{base}/a.csv")
    csv_files.write_listings_csv(spark.createDataFrame([("2002", 2, "m2")], "year string, seq bigint, model string"),
                                 f"{base}/b.csv")
    both = csv_files.read_layouts(spark, [("A", f"{base}/a.csv"), ("B", f"{base}/b.csv"), ("C", f"{base}/none")])
    got = sorted((r["data_source"], r["model"], r["year"]) for r in both.collect())
    assert got == [("A", "m1", "2001"), ("B", "m2", "2002")]


def test_files_of_one_folder_match_by_their_own_header(spark):
    base = scratch()
    os.makedirs(f"{base}/in/deep")
    # Made-up cells: a comma, a quote, a line break, and a column that one file lacks.
    with open(f"{base}/in/a.csv", "w", encoding="utf-8") as f:
        f.write('seq,model,year\n1,"Škoda, ""8""\nlong",2001\n')
    with open(f"{base}/in/deep/b.csv", "w", encoding="utf-8") as f:
        f.write("model,seq\nm2,2\n")
    rows = csv_files.load_listings(spark, [f"{base}/none", f"{base}/in"]).orderBy("seq").collect()
    assert [(r["seq"], r["model"], r["year"]) for r in rows] == [(1, 'Škoda, "8"\nlong', "2001"), (2, "m2", None)]
    os.makedirs(f"{base}/empty")
    assert csv_files.load_listings(spark, [f"{base}/empty", f"{base}/in"]) is None


def test_index_from_csv_equals_index_from_tables(spark, small):
    t, root = Tables(spark, small), scratch()
    csv_files.write_listings_csv(t.bat_listings.drop("attributes"), f"{root}/second/bat")
    csv_files.write_listings_csv(t.cnb_listings, f"{root}/first/cnb")
    places = {tag: [f"{root}/{place}/{tag.lower()}" for place in ("first", "second")] for tag in ("BAT", "CNB")}
    got = publishing.score_csv_files(spark, places, t.social_rules, f"{root}/out", AS_OF)
    want = scored(spark, small)
    assert got.schema.names == want.schema.names
    columns = ["model", "quarter", "make", "year", "total_auctions", "Quarter_Rank", F.round("MII_Index", 8), "calculation_date"]
    assert got.select(*columns).exceptAll(want.select(*columns)).count() == 0 and got.count() == want.count()
    assert os.path.exists(f"{root}/out/results/v_20250630_0000/_SUCCESS")
    assert publishing.score_csv_files(spark, {"BAT": [f"{root}/none"]}, t.social_rules, f"{root}/no", AS_OF) is None
    assert not os.path.exists(f"{root}/no")
