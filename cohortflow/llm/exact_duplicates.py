"""Exact duplicates by full text, with groups of any size.

Copies are merged in three steps that all compare whole texts: within a task (Spark's partial
aggregation), among the tasks of one salt, and over all salts. A text that fills a third of the
table thus reaches the last step as one row per salt. Only digests travel back to the documents:
the merge has proved that a digest stands for one text. Should two texts ever share a digest, their
documents are matched by text instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import read_documents

SALTS = 16


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _merged(rows: DataFrame) -> DataFrame:
    salted = (
        rows.withColumn("_salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "text", "_salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs(doc_id, text)``.

    Rows with identical texts form a group, and the row with the largest id stays. A null text
    equals an empty one. A row without an id never wins against one with an id; in a group without
    any id all rows are kept. Rows that repeat the winning id are all kept. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    groups = (
        _merged(rows)
        .groupBy("digest")
        .agg(F.count("*").alias("_texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .where("_texts > 1 or group_size > 1")
        .checkpoint()
    )
    found = rows.select("doc_id", "digest").join(groups, "digest", "left").where("_texts is null or _texts = 1")
    shared = groups.where("_texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = rows.join(shared, "digest", "left_semi")
        by_text = clashing.join(_merged(clashing), ["digest", "text"])
        found = found.drop("_texts").unionByName(by_text.drop("text"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical texts in the whole ``documents`` table."""
    found = exact_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
