"""Versioned tables that are dealt into buckets by a key.

Equal keys always lie in the same bucket, so a join or an aggregation by the key
reads the table as it is and only the other side moves.  Each version is
registered with the session's catalog when it is read, which is how Spark learns of
the buckets; the files themselves are plain Parquet.

The number of buckets is fixed when the table is made, and kept as the name of a
folder beside the versions.  Take enough for the table it will become: a bucket is
read by one task.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from auctionlens.sources.store import VersionedTable, _fs, list_children

BUCKETS_PREFIX = "buckets_"


class BucketedTable(VersionedTable):
    """`buckets` counts for a new table; by default, as many as a shuffle has partitions."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        super().__init__(spark, root)
        self.key = key
        kept = [int(name[len(BUCKETS_PREFIX):]) for name in list_children(spark, self.root) if name.startswith(BUCKETS_PREFIX)]
        self.buckets = kept[0] if kept else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not kept:
            fs, path = _fs(spark, f"{self.root}/{BUCKETS_PREFIX}{self.buckets}")
            fs.mkdirs(path)

    def _register(self, path: str, schema: T.StructType) -> str:
        name = f"version_{sha256(path.encode()).hexdigest()[:24]}"
        key = f"`{self.key}`"
        columns = T.StructType([T.StructField(f.name, f.dataType) for f in schema]).toDDL()
        place = path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )
        return name

    def load(self, path: str) -> DataFrame:
        return self.spark.table(self._register(path, self.spark.read.parquet(path).schema))

    def save(self, df: DataFrame, path: str) -> None:
        self._insert(df.repartition(self.buckets, self.key), path)

    def _insert(self, df: DataFrame, path: str) -> None:
        df.write.insertInto(self._register(path, df.schema), overwrite=True)

    def append(self, current: DataFrame, added: DataFrame, stamp: str) -> str:
        """Write `current`, a version of this table, and `added` rows as version `stamp`.

        Only `added` is shuffled: `current` is read and written bucket by bucket.
        Columns that one side lacks are null there.
        """
        if not self.is_complete(stamp):
            dealt = added.repartition(self.buckets, self.key)
            self._insert(current.unionByName(dealt, allowMissingColumns=True), self.version_path(stamp))
        return stamp
