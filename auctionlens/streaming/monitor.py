"""Stream monitors: first-seen URLs, fetch errors and per-quarter volume."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from auctionlens.operators import extraction, ingest
from auctionlens.sources.store import VersionedTable


NEW_URL = "url string, seq long, source string, fetched_at timestamp_ntz"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Groups of URLs that are remembered together.
URL_GROUPS = 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def accepted_pages(pages: DataFrame) -> DataFrame:
    """(url, seq, source, fetched_at) of pages that hold a listing record: fetched
    without error, finished and carrying enough data.  `pages` may be a stream."""
    checked = ingest.page_checks(pages).where("outcome is null")
    return checked.select("url", "seq", "source", F.col("fetched_at").cast("timestamp_ntz"))


class FirstTime(StatefulProcessor):
    """Passes on each URL's earliest page of the first micro-batch that has it, and nothing later.

    A key is a group of URLs.  Its state is a list with an entry for each micro-batch
    that had unseen URLs, so a group costs a few calls to the state store however
    many URLs it has.  Stored URLs come in as its first entry.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getListState("seen", "urls array<string>")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues) -> None:
        for urls in initialState["urls"]:
            self.seen.appendValue((list(urls),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        parts = [some for some in rows if len(some)]
        if not parts:
            return
        firsts = pd.concat(parts).sort_values("seq").drop_duplicates("url")
        known = {url for (urls,) in self.seen.get() for url in urls}
        unseen = firsts[[url not in known for url in firsts["url"]]]
        if len(unseen):
            self.seen.appendValue((unseen["url"].tolist(),))
            yield unseen[["url", "seq", "source", "fetched_at"]]


def stream_new_urls(pages: DataFrame, stored_urls: DataFrame, out_path: str, checkpoint: str) -> None:
    """Emit each accepted URL the first time it is seen, across restarts.

    Seen URLs are kept in groups in RocksDB, on the executors' disks and in the
    checkpoint.  `stored_urls` fill that state in the first micro-batch and are not
    read again; a micro-batch reads the groups that its own URLs belong to.  The file
    sink's commit log makes every row land exactly once.
    """
    conf = pages.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    group = F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS)).alias("url_group")
    known = stored_urls.select(F.col("auction_url").alias("url")).where("url is not null").distinct()
    known = known.groupBy(group).agg(F.collect_list("url").alias("urls"))
    try:
        seen_first = accepted_pages(pages).select("*", group).groupBy("url_group").transformWithStateInPandas(
            FirstTime(), NEW_URL, "append", "none", known.groupBy("url_group")
        )
        (
            seen_first.writeStream.format("parquet")
            .option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(NEW_URL).parquet(out_path)


def stream_fetch_errors(pages: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append failed and unfinished fetches to a Parquet table; the file
    sink's commit log makes every row land exactly once across restarts."""
    (
        extraction.fetch_errors(pages)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_quarter_volume(pages: DataFrame, bat_stored: DataFrame, cnb_stored: DataFrame,
                          root: str, checkpoint: str) -> None:
    """Running page counts per collector and fetch quarter.

    A streaming aggregation with no watermark, so no late page is dropped;
    its state lives in the checkpoint.  Each trigger publishes the complete
    counts as a version named by the batch id.
    """
    outcomes = ingest.page_outcomes(pages, bat_stored, cnb_stored)
    counts = outcomes.groupBy("source", F.date_format("fetched_at", "yyyy'Q'Q").alias("quarter")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
    )
    table = VersionedTable(pages.sparkSession, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, f"{batch_id:012d}")

    (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


# A collector's run ends when its next fetch comes later than this.
RUN_GAP = "1 hour"
RUN_COUNTS = ["started", "ended", "pages", "failed"]

COLLECTION_RUNS_SQL = """
with gaps as (
    select source, fetched_at, error,
        fetched_at - lag(fetched_at) over (partition by source order by fetched_at) > interval 1 hour as apart
    from listing_pages
), numbered as (
    select *, count(*) filter (apart) over (partition by source order by fetched_at) as run from gaps
)
select source, min(fetched_at) as started, max(fetched_at) as ended, count(*) as pages,
    count(error) as failed, 100.0 * count(error) / count(*) as failed_pct
from numbered group by source, run
"""


def fetch_spans(pages: DataFrame) -> DataFrame:
    """Each collector's fetches by span of `RUN_GAP`: the first and last time, pages and failures.

    Fetches of one span always belong to the same run.  `pages` may be a stream.
    """
    return pages.groupBy("source", F.window("fetched_at", RUN_GAP)).agg(
        F.min("fetched_at").alias("started"), F.max("fetched_at").alias("ended"),
        F.count(F.lit(1)).alias("pages"), F.count("error").alias("failed"),
    ).select("source", *RUN_COUNTS)


def joined_runs(spans: DataFrame) -> DataFrame:
    """Runs from `fetch_spans`: neighbours no further apart than `RUN_GAP` are one run.

    The windows hold a row for each span of the calendar at most, however many pages were fetched.
    """
    by_time = Window.partitionBy("source").orderBy("started")
    apart = F.col("started") > F.lag("ended").over(by_time) + F.expr(f"interval {RUN_GAP}")
    numbered = spans.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(by_time))
    runs = numbered.groupBy("source", "run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("pages").alias("pages"), F.sum("failed").alias("failed"),
    )
    times = [F.col(c).cast("timestamp_ntz").alias(c) for c in ("started", "ended")]
    return runs.select("source", *times, "pages", "failed", (100.0 * F.col("failed") / F.col("pages")).alias("failed_pct"))


def collection_runs(pages: DataFrame) -> DataFrame:
    """When each collector ran, how many pages a run fetched and how many of them failed."""
    return joined_runs(fetch_spans(pages))


def stream_collection_runs(pages: DataFrame, root: str, checkpoint: str) -> None:
    """Keep `collection_runs` current: every trigger publishes all runs as a version named by the batch id.

    There is no watermark, so no page comes too late to count: it may extend a run or
    join two into one.  The state in the checkpoint has one entry per collector and span.
    """
    table = VersionedTable(pages.sparkSession, root)
    (
        fetch_spans(pages).writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: table.write(joined_runs(batch), f"{batch_id:012d}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
