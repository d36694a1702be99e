"""From raw documents to a tokenized training mix, in five stages.

Every stage takes what the one before it kept. ``run`` writes each stage's rows to the shared folder
and reads them back, so a lost executor costs at most one stage. Rows that no later stage needs are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.bpe import encode_and_decode, read_definition
from cohortflow.llm.line_dedup import without_repeated_lines
from cohortflow.llm.mixture import sample_mixture
from cohortflow.llm.near_duplicates import near_duplicates
from cohortflow.llm.quality import good_documents
from cohortflow.llm.text import read_documents
from cohortflow.session import delete_folder, shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or stray from their language."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that an earlier document has."""
    shared_dir(spark)
    columns = docs.columns
    cut = without_repeated_lines(docs)
    if "n_chars" in columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    shared_dir(spark)
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or skip documents so that sources reach their target weights; documents without words go.

    Rows that share an id, or have none, are taken equally often.
    """
    shared_dir(spark)
    sampled = sample_mixture(docs).where("size > 0").groupBy(F.col("doc_id").alias("_id"))
    copies = sampled.agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("_copies")))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", repeated).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text decoded from them, for checks of what a model will see."""
    return encode_and_decode(docs, read_definition())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_near_duplicate),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the training mix made from the ``documents`` table under ``base_dir``."""
    docs = read_documents(spark, base_dir)
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
        if place:
            delete_folder(spark, f"{folder}/{place - 1}")
    return docs
