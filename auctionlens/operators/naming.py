"""Linking misspelt and reordered names of the same car model.

Names with the same words in any order are one spelling.  A spelling with one letter
changed, dropped or doubled is taken for a slip of a far more frequent one.  Slips are
found by equality: two words that differ by one letter become the same when a letter
is left out of one or both, so each spelling is looked up under its words with one of
them shortened.  Only letters are left out, since numbers tell models apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlens.sources.workspace import materialize

#: A spelling is a slip of another that is used this many times as often.
FREQUENT = 3


def _spelling(name):
    """The words of a name, lower-cased and in alphabetical order."""
    return F.array_join(F.array_sort(F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda word: word != "")), " ")


def _entries(spellings: DataFrame) -> DataFrame:
    """Every spelling with one word replaced by itself or by itself without one letter, word by word.

    An entry for an added empty word meets names in which a word of one letter was dropped.
    """
    words = spellings.select("spelling", "uses", F.split("spelling", " ").alias("words"))
    each = words.select("spelling", "uses", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
    rest = F.array_join(F.filter("words", lambda word, i: i != F.col("at")), " ")
    shorter = F.expr(
        "transform(filter(sequence(1, greatest(char_length(word), 1)), i -> substring(word, i, 1) rlike '\\\\p{L}'),"
        " i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))"
    )
    return each.select("spelling", "uses", rest.alias("rest"), F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("word"))


def linked_names(names: DataFrame) -> DataFrame:
    """(name, group_id) of every distinct name of `names` (name); equal group ids mean the same car.

    Groups follow from the names and how often each is used.  A null name has
    a group of its own.  Only distinct names are compared, and only those that meet at
    an entry, of which the most frequent speaks for all.
    """
    uses = names.groupBy("name").agg(F.count(F.lit(1)).alias("uses")).withColumn("spelling", _spelling(F.col("name")))
    uses = materialize(uses, "names")
    spellings = uses.where("spelling is not null").groupBy("spelling").agg(F.sum("uses").alias("uses"))
    entries = materialize(_entries(spellings), "name-entries")
    best = F.max(F.struct("uses", "spelling"))
    met = entries.join(entries.groupBy("rest", "word").agg(best.alias("top")), ["rest", "word"])
    links = materialize(
        met.where(F.col("top.uses") >= FREQUENT * F.col("uses")).groupBy("spelling").agg(F.max("top").alias("top"))
        .select("spelling", F.col("top.spelling").alias("meant")), "slips",
    )
    # What a slip is taken for may be taken for a slip itself; each step is far more frequent than the last.
    while True:
        further = links.join(links.select(F.col("spelling").alias("meant"), F.col("meant").alias("further")), "meant", "left")
        if further.where("further is not null").isEmpty():
            break
        links = materialize(further.select("spelling", F.coalesce("further", "meant").alias("meant")), "slips")
    return uses.join(links, "spelling", "left").select("name", F.xxhash64(F.coalesce("meant", "spelling")).alias("group_id"))


def with_groups(rows: DataFrame) -> DataFrame:
    """`rows`, all columns, with the group_id of each row's `name`."""
    groups = linked_names(rows.select("name")).withColumnRenamed("name", "_name")
    return rows.join(groups, rows["name"].eqNullSafe(groups["_name"])).drop("_name")
