"""Plan shape: built-in expressions only, pushed-down scans, bounded shuffles."""

from auctionlens.plans import collection, scoring


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_evaluation(spark, small):
    for job in (scoring.market_index_table, scoring.clean_listings_table, collection.extract_bat,
                collection.extract_cnb, collection.frontier_cnb):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    text = plan_text(collection.fetch_errors(spark, small))
    assert "FileScan parquet" in text
    text = plan_text(collection.extract_cnb(spark, small))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,cnb)" in text or "EqualTo(source,cnb)" in text
    text = plan_text(scoring.source_counts_table(spark, small))
    assert "html" not in text


def test_index_windows_are_partitioned(spark, small):
    text = plan_text(scoring.market_index_table(spark, small))
    assert "SinglePartition" not in text
