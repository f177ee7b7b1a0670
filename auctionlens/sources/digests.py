"""Versioned tables whose versions can be compared without reading all of them.

Rows lie in ranges of their key's hash, and every version keeps a digest of each
range.  Equal digests mean equal rows, so a comparison reads the digests first
and then only ranges that differ: folders are pruned and files filtered by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.sources.store import VersionedTable

#: Ranges, as binary digits of the hash, and the digits of them that name a folder.
RANGE_BITS, FOLDER_BITS = 12, 5


class DigestedTable(VersionedTable):
    """Versions with one row per `key`; digests cover the key and `columns`."""

    def __init__(self, spark: SparkSession, root: str, key: str, columns: list[str]):
        super().__init__(spark, root)
        self.key, self.columns = key, columns
        self.digests = VersionedTable(spark, f"{self.root}/digests")

    def write(self, df: DataFrame, stamp: str) -> str:
        super().write(df, stamp)
        self.digests.write(self._digests(self.load(self.version_path(stamp))), stamp)
        return stamp

    def save(self, df: DataFrame, path: str) -> None:
        place = F.xxhash64(self.key)
        ranged = df.withColumns({"_range": F.shiftrightunsigned(place, 64 - RANGE_BITS), "_folder": F.shiftrightunsigned(place, 64 - FOLDER_BITS)})
        ranged.repartition("_folder").sortWithinPartitions("_range").write.mode("overwrite").partitionBy("_folder").parquet(path)

    def _digests(self, rows: DataFrame) -> DataFrame:
        """Rows and the sum of their hashes in each range; nulls are hashed apart from any text."""
        marked = [value for c in self.columns for value in (F.col(c).isNull(), F.col(c))]
        each = F.xxhash64(F.col(self.key), *marked).cast("decimal(38,0)")
        return rows.groupBy("_range").agg(F.count(F.lit(1)).alias("rows"), F.sum(each).alias("digest"))

    def differing_ranges(self, older: str, newer: str) -> list[int]:
        """Ranges whose rows differ between two versions, of at most 2 ** RANGE_BITS."""
        sides = [self.digests.read(stamp).select("_range", F.struct("rows", "digest").alias(name)) for name, stamp in (("a", older), ("b", newer))]
        differ = sides[0].join(sides[1], "_range", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
        return sorted(row["_range"] for row in differ.select("_range").collect())

    def changes(self, older: str, newer: str) -> DataFrame:
        """(key, change, changed_columns) of every row that was added, removed or changed from `older` to `newer`.

        changed_columns joins the names of those `columns` that differ by commas; it is null
        for added and removed rows.  Null equals null only.
        """
        ranges = self.differing_ranges(older, newer)
        folders = sorted({number >> (RANGE_BITS - FOLDER_BITS) for number in ranges})

        def side(stamp: str, name: str) -> DataFrame:
            rows = self.read(stamp).where(F.col("_folder").isin(folders) & F.col("_range").isin(ranges))
            return rows.select(F.col(self.key).alias(f"{name}_key"), F.struct(*self.columns).alias(name))

        both = side(older, "a").join(side(newer, "b"), F.col("a_key").eqNullSafe(F.col("b_key")), "full_outer")
        different = F.concat_ws(",", *[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in self.columns])
        change: Column = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(different != "", "changed")
        found = both.select(F.coalesce("a_key", "b_key").alias(self.key), change.alias("change"), F.when(change == "changed", different).alias("changed_columns"))
        return found.where("change is not null")
