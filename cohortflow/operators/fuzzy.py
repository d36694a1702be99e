"""Fuzzy joins of names within a small edit distance.

Two names at most two edits apart share a string that each gives when up to two of its characters are
deleted. So both sides are expanded into these strings and meet in an ordinary equality join, however
many names there are. Only the first characters are expanded: the law holds for equally long beginnings
too, and a long name needs no more keys than a short one. Every meeting pair is then measured in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
KEY_CHARS = 20


def deletion_keys(text: Column) -> Column:
    """Hashes of the first ``KEY_CHARS`` characters with none, one or two of them deleted."""

    def keys(start: Column) -> Column:
        n = F.length(start)

        def without(i: Column, j: Column) -> Column:
            kept = [F.substring(start, F.lit(1), i - 1), F.substring(start, i + 1, j - i - 1), F.substring(start, j + 1, n)]
            return F.xxhash64(F.concat(*kept))

        return F.flatten(F.transform(F.sequence(F.lit(0), n), lambda i: F.transform(F.sequence(i, n), lambda j: without(i, j))))

    # Passed on as an array's only element, the beginning is made once and not again for every key.
    return F.array_distinct(F.flatten(F.transform(F.array(F.substring(text, 1, KEY_CHARS)), keys)))


def match_names(entries: DataFrame, known: DataFrame, group: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(group, entry, name, distance): all ``known(group, name)`` at most ``max_distance`` from an entry.

    ``entries(group, entry)`` and names are compared within their group, in lower case and by code
    point. All such names are listed, not only the nearest. Rows with a null match nothing; repeated
    rows count once.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    # A name has up to 211 keys. Sizes are estimated without them, so a list of names can look small enough for one task
    # or for a broadcast when its keys are not. So names are dealt to a fixed number of tasks, and a merge join keeps
    # both sides on the executors. The key comes first, since it sorts faster than the group.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(df: DataFrame, col: str) -> DataFrame:
        rows = df.select(group, col).dropna().repartition(tasks, group, col).distinct()
        return rows.select(group, col, F.explode(deletion_keys(F.lower(col))).alias("_key"))

    met = keyed(entries, "entry").hint("merge").join(keyed(known, "name"), ["_key", group])
    pairs = met.select(group, "entry", "name").distinct()
    distance = F.levenshtein(F.lower("entry"), F.lower("name"), max_distance)
    return pairs.withColumn("distance", distance.cast("int")).where("distance >= 0")


def match_quality(matches: DataFrame, truth: DataFrame, group: str) -> DataFrame:
    """(entries, found, single, single_right): how well ``matches`` recover ``truth(group, entry, name)``.

    ``found`` counts the entries whose true name is listed, ``single`` those with exactly one name, and
    ``single_right`` those of them where it is the true one.
    """
    right = truth.select(group, "entry", "name").distinct().withColumn("_right", F.lit(True))
    judged = matches.join(right, [group, "entry", "name"], "full").groupBy(group, "entry").agg(
        F.count("distance").alias("_n"), F.count_if(F.col("_right") & F.col("distance").isNotNull()).alias("_hits"), F.max("_right").alias("_known")
    )
    single = F.col("_n") == 1
    return judged.where("_known").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("_hits") > 0).alias("found"),
        F.count_if(single).alias("single"),
        F.count_if(single & (F.col("_hits") == 1)).alias("single_right"),
    )
