"""Versioned tables on any Hadoop file system.

A table is a folder of immutable versions, ``<root>/v_<stamp>``.  A version
is complete once Spark's job commit has written its ``_SUCCESS`` marker;
readers take the newest complete version, so a failed or running write is
never seen, and the older versions remain as backups.  Writing a stamp that
already has a complete version does nothing, which makes replays of the same
write (a retried job, a replayed micro-batch) harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "v_"
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files at or below `path`, in name order, markers and hidden files left out."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath()
        if not str(file.getName()).startswith(("_", ".")):
            found.append(str(file.toString()))
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, empty for an empty file."""
    fs, p = _fs(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, stamp: str) -> str:
        return f"{self.root}/{VERSION_PREFIX}{stamp}"

    def is_complete(self, stamp: str) -> bool:
        return path_exists(self.spark, f"{self.version_path(stamp)}/{SUCCESS}")

    def versions(self) -> list[str]:
        """Stamps of complete versions, oldest first."""
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(VERSION_PREFIX):
                stamp = name[len(VERSION_PREFIX):]
                if self.is_complete(stamp):
                    out.append(stamp)
        return sorted(out)

    def current(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, stamp: str | None = None) -> DataFrame | None:
        stamp = stamp or self.current()
        if stamp is None:
            return None
        return self.load(self.version_path(stamp))

    def load(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def save(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def write(self, df: DataFrame, stamp: str) -> str:
        """Write `df` as version `stamp` unless that version is complete.

        An incomplete folder of the same stamp (a failed attempt, never
        visible to readers) is replaced.
        """
        if not self.is_complete(stamp):
            self.save(df, self.version_path(stamp))
        return stamp


class LayeredVersions:
    """Versions of a table that only gains rows: each is the first one and all layers up to it.

    All layers are written together, each to a folder of its own, and count once
    the write is complete.  No version copies the rows of another.
    """

    def __init__(self, first: DataFrame, root: str, layer: str):
        self.first, self.root, self.layer = first, root.rstrip("/"), layer

    def write(self, added: DataFrame) -> None:
        """Keep rows by the number in their `layer` column (from 1), unless that is done already."""
        if not path_exists(added.sparkSession, f"{self.root}/{SUCCESS}"):
            added.repartition(self.layer).write.mode("overwrite").partitionBy(self.layer).parquet(self.root)

    def versions(self) -> list[int]:
        """Numbers of the versions that differ from the one before; 0 is the first."""
        names = [name for name in list_children(self.first.sparkSession, self.root) if name.startswith(f"{self.layer}=")]
        return [0, *sorted(int(name.split("=")[1]) for name in names)]

    def read(self, version: int) -> DataFrame:
        """The table as of `version`, with the layer that each row came in."""
        kept = self.first.withColumn(self.layer, F.lit(0))
        if self.versions() == [0]:
            return kept
        added = self.first.sparkSession.read.parquet(self.root).where(F.col(self.layer) <= version)
        return kept.unionByName(added, allowMissingColumns=True)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_history(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A listing history by its declared columns.

    ``location`` is a versioned table root (its newest complete version is
    read) or a plain Parquet path.  A missing location is a first run and
    gives an empty table with the declared columns; any other read error is
    raised, never turned into an empty history.
    """
    if not path_exists(spark, location):
        return empty_like(spark, schema)
    names = list_children(spark, location)
    if any(n.startswith(VERSION_PREFIX) for n in names):
        df = VersionedTable(spark, location).read()
        if df is None:
            return empty_like(spark, schema)
    else:
        df = spark.read.parquet(location)
    return conform(df, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns with their declared types, absent ones null, then
    all other stored columns as they are."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    declared = {f.name for f in schema.fields}
    return df.select(*cols, *[c for c in df.columns if c not in declared])


def load_first_existing(spark: SparkSession, locations: list[str]) -> DataFrame | None:
    """Read the first location that exists; None when none does.

    A location that exists but cannot be read raises; it is never skipped
    in favour of the next one.
    """
    for loc in locations:
        if path_exists(spark, loc):
            return spark.read.parquet(loc)
    return None
