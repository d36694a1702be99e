"""Shards of nearly equal size, cut at sampled splitters.

Texts are ordered by a hash, so copies of a text lie side by side. A sample of these keys, drawn in
proportion to text size, gives boundaries that cut the table into many ranges of similar size. The
ranges are then measured over all rows. A range that turns out overfull holds a text with very many
copies or a very long one: such texts leave the range and are dealt to pieces of their own by document id.
Shards finally take whole ranges and pieces, the largest first and always into the shard with the least
data, which evens out what the sample left uneven.

Only one line per range reaches Spark's driver, and a shard is numbered range by range, so no task sorts
a whole shard. Texts are read once; all later steps work on a few numbers per document.
"""

from __future__ import annotations

import heapq
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.text import read_documents

SHARDS = 40
#: Ranges per shard, or more where a range would hold over ``RANGE_ROWS`` rows.
SHARD_RANGES = 50
RANGE_ROWS = 5_000_000
#: Sampled keys per range.
DRAWS = 8
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16
_KEY_BITS = 52


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS).alias("key"),
    )


def _boundaries(measured: DataFrame, step: float, seed: int) -> list[float]:
    """Keys at every ``step`` bytes, estimated from a sample in which a document's chance grows with its size."""
    expected = F.col("size") * (DRAWS / step)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = measured.where(draw < expected).select("key", F.greatest(expected, F.lit(1.0)).alias("weight"))
    boundaries, passed = [], 0.0
    for key, weight in sorted(map(tuple, sample.collect())):
        passed += weight
        if passed >= DRAWS:
            boundaries.append(float(key))
            passed = 0.0
    return sorted(set(boundaries))


def _outsized(ranged: DataFrame, step: float) -> DataFrame:
    """Texts of overfull ranges that fill a range by themselves, with the bytes of all their copies."""
    overfull = ranged.groupBy("range").agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > 2 * step).select("range")
    # Fewer than half of all ranges can be overfull, so their list is small enough to broadcast.
    bytes_of_text = ranged.join(F.broadcast(overfull), "range", "left_semi").groupBy("key").agg(F.sum("size").alias("bytes"))
    return bytes_of_text.where(F.col("bytes") > step)


def _dealt(pieces: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(piece, shard, first slot) of each (piece, bytes, rows), the largest first into the emptiest shard."""
    filled = [(0, 0, shard) for shard in range(shards)]
    placed = []
    for piece, size, rows in sorted(pieces, key=lambda p: (-p[1], p[0])):
        taken, slots, shard = heapq.heappop(filled)
        placed.append((piece, shard, slots))
        heapq.heappush(filled, (taken + size, slots + rows, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs(doc_id, text)``.

    Shards hold nearly the same number of bytes, as far as single documents allow; ``size`` is the text
    in UTF-8 plus 16. Slots number the rows of each shard from 0 without gaps. Copies of a text share a
    shard unless they would fill a range by themselves. A null text counts as empty. The same rows always
    get the same shards. Repeated rows take a slot each; other columns are ignored.
    """
    spark = docs.sparkSession
    measured = _measured(docs).checkpoint()
    total, rows = measured.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * SHARD_RANGES, math.ceil(rows / RANGE_ROWS))
    step = max(total / ranges, 1.0)
    splits = [-math.inf, *_boundaries(measured, step, seed), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_place", outputCol="range")
    ranged = (
        cut.transform(measured.withColumn("_place", F.col("key").cast("double"))) if len(splits) > 2 else measured.withColumn("range", F.lit(0))
    ).withColumn("range", F.col("range").cast("int"))

    # At most one text per ``step`` bytes is outsized, so this table is never longer than the list of ranges.
    outsized, first = [], len(splits)
    for key, size in _outsized(ranged, step).orderBy("key").collect():
        outsized.append((key, first, math.ceil(size / step)))
        first += outsized[-1][2]
    outsized = spark.createDataFrame(outsized, "key long, _first int, _pieces int")
    piece = F.col("_first") + F.pmod(F.xxhash64("doc_id"), F.col("_pieces")).cast("int")
    pieces = ranged.join(F.broadcast(outsized), "key", "left").select(
        "doc_id", "size", "text_crc32", "key", F.coalesce(piece, "range").alias("piece")
    )
    filled = pieces.groupBy("piece").agg(F.sum("size"), F.count("*")).collect()
    dealt = spark.createDataFrame(_dealt([tuple(r) for r in filled], shards), "piece int, shard int, _slot long")
    order = Window.partitionBy("piece").orderBy("key", "doc_id")
    return (
        pieces.withColumn("_row", F.row_number().over(order))
        .join(F.broadcast(dealt), "piece")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_row") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table in shards of nearly equal bytes."""
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    sharded = shard_documents(read_documents(spark, base_dir))
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
