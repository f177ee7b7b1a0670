"""From raw documents to training tokens, in five stages.

Every stage works on all that the one before it kept, which is written to the
shared folder as Parquet and read again, so a lost executor costs a stage at
most.  Stages but the last keep the columns of `documents`:

1. quality: documents that the quality classifier rejects go;
2. lines: lines that many documents repeat stay in one of them;
3. near_duplicates: one document of each group of near copies stays;
4. decontamination: documents with passages of the benchmark go;
5. tokens: byte-level BPE ids of what is left, and whether they decode to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm import bpe, decontamination, line_dedup, quality, simhash
from auctionlens.sources.tables import read_table
from auctionlens.sources.workspace import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out(F.col("doc_id")))
    return quality.keep_good(docs, quality.fit(docs, labels))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = line_dedup.drop_repeated_lines(docs, line_dedup.add_documents(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_firsts(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids, and whether the ids decode to the text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    rows = bpe.encode_and_decode(docs.select("doc_id", "text"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("restored"))


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
