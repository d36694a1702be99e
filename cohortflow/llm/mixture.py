"""Mixing document sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies: the source's target size
over its size. Running sums of these expectations, shifted by one random offset per source, cross
a whole number once for every copy to take. Documents are lined up by size first, so each stretch
of the line is sampled evenly and the words taken stay near the target even when sizes differ
widely. A document's place comes from a range partitioning over the whole table plus the row counts
of the partitions before it, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.text import read_documents

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2.0
_ROW_BITS = 33


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size)``.

    ``share`` times all sizes is dealt out by weight. A source takes at most ``max_copies`` times
    its size, and what it can't take goes to the others by weight. This ends at one common level of
    words per weight, the largest of the levels found when sources fill up in order of capacity.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("_place", F.row_number().over(in_order)).withColumn(
        "_weight", F.element_at(cycle, ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    )
    room = F.col("source_size") * max_copies
    filling = Window.orderBy(room / F.col("_weight"), "_place")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("_level", left / weight_left).withColumn("_level", F.max("_level").over(everything))
    return levelled.withColumn("target", F.least(room, F.col("_weight") * F.col("_level"))).drop("_place", "_weight", "_level")


def sample_mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: float = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every row of ``docs(doc_id, source, text)``.

    Sources in code-point order, null last, take the ``weights`` in turn. ``copies`` says how often
    the mix holds the document, at most ``max_copies`` rounded up; ``taken`` is the words of all its
    copies. Null, empty and blank texts have size 0. A source without words has target 0 and no
    copies. The same rows always give the same mix. Other columns are ignored.
    """
    order = [F.asc_nulls_last("source"), F.asc("size"), F.asc("doc_id")]
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size")
    ).checkpoint()
    lined = (
        sized.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
        .checkpoint()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lined.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_part")
    )
    ahead = Window.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(
        lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n")), weights, share, max_copies
    ).select(
        F.col("source").alias("_source"), "source_size", "target", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before_source")
    )
    placed = lined.join(parts, "_part").join(sources, F.col("source").eqNullSafe(F.col("_source")))
    place = F.col("_before_part") - F.col("_before_source") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rate * (place + 1) + offset) - F.floor(rate * place + offset)
    return placed.withColumn("copies", copies.cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all sources of the whole ``documents`` table."""
    return sample_mixture(read_documents(spark, base_dir))
