"""Near-duplicate documents by min-max hashing over five-word shingles.

Every permutation of the shingle hashes gives two signature slots, its minimum and its maximum, so
a signature costs half the hash evaluations of plain MinHash. Four slots form a band. Documents
that agree in a band share a bucket; 28 bands miss a pair at a similarity of 0.75 about once in
40,000 times, and more similar pairs less often.

Buckets only propose. Documents with equal shingle sets are first folded into one class. Each class
then joins the neighbourhood of the smallest class of each of its buckets, so every pair that shares
a bucket meets in a neighbourhood, while rows grow with the number of bucket entries and not with its
square. Full shingle sets are compared in two steps: first every member with the centre, which takes one
comparison each and settles large groups of copies, then each member that the centre did not link with
the whole neighbourhood. Large neighbourhoods are cut into blocks, so a task holds two blocks at most: one
of members and one of those that are compared with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import find_words, mix, read_documents, shingles, text_bytes, text_slices
from cohortflow.operators.graph import connected_components

SIMILAR_PERCENT = 75
BAND_SLOTS = 4
BANDS = 28
BLOCK_SHINGLES = 1_000_000
BLOCK_CLASSES = 2_000


def _permutations(count: int) -> np.ndarray:
    return mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).reshape(count, 2) | np.uint64(1)


def band_keys(values: np.ndarray, number: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """Band keys of each row: ``bands`` hashes, each over four minima or four maxima."""
    begin = np.cumsum(number) - number
    keys = np.zeros((bands, len(number)), dtype=np.uint64)
    for i, (flip, factor) in enumerate(_permutations(bands // 2 * BAND_SLOTS)):
        permuted = (values ^ flip) * factor
        low = i // BAND_SLOTS * 2
        keys[low] = mix(keys[low] + np.minimum.reduceat(permuted, begin))
        keys[low + 1] = mix(keys[low + 1] + np.maximum.reduceat(permuted, begin))
    return mix(keys + np.arange(bands, dtype=np.uint64)[:, None]).T


def _sets(values: np.ndarray, number: np.ndarray) -> Iterator[np.ndarray]:
    for part in np.split(values, np.cumsum(number)[:-1]):
        part = np.sort(part)
        yield part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) else part


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values, number = shingles(find_words(*text_bytes(batch.column("text"))))
        sets = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest()) for s in _sets(values, number)]
        full = np.flatnonzero(number)
        bands = np.zeros((len(number), BANDS), dtype=np.uint64)
        if len(full):
            bands[full] = band_keys(values, number[full])
        offsets = np.arange(len(number) + 1, dtype=np.int32) * BANDS
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([n for n, _ in sets], type=pa.int64()),
                "set_key": pa.array([key if n else None for n, key in sets], type=pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64))),
            }
        )


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        values, number = shingles(find_words(*text_bytes(batch.column("text"))))
        sets = pa.array([s.tobytes() for s in _sets(values, number)], type=pa.binary())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": sets})


def verified_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between each ``probe`` of ``group`` and the other members with similar enough shingle sets.

    Links that only join what others have joined already are left out.
    """
    group = group.sort_values(["probe", "doc_id"], ascending=[False, True]).drop_duplicates("doc_id")
    ids = group["doc_id"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    size = np.array([len(s) for s in sets])
    begin = np.cumsum(size) - size
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, dtype=bool)
    label = np.arange(len(ids))
    links = []
    for i in range(int(group["probe"].sum())):
        own = codes[begin[i] : begin[i] + size[i]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], begin, dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero(100 * common >= SIMILAR_PERCENT * (size + size[i] - common))
        found, first = np.unique(label[near], return_index=True)
        links.extend((ids[i], ids[j]) for other, j in zip(found, near[first]) if other != label[i])
        label[np.isin(label, found)] = label[i]
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """(centre, doc_id, n_shingles): each class beside the smallest class of each of its buckets."""
    entries = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    centres = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("_last"))
        .where("centre < _last")
        .select("bucket", "centre")
        .checkpoint()
    )
    return entries.join(centres, "bucket").select("centre", "doc_id", "n_shingles").distinct().checkpoint()


def _blocks(shingles: Column, classes: Column) -> Column:
    return F.ceil(F.greatest(shingles / BLOCK_SHINGLES, classes / BLOCK_CLASSES, F.lit(1))).cast("int")


def _in_blocks(near: DataFrame) -> DataFrame:
    """(centre, members, probes, doc_id, probe): every member beside every probe of its neighbourhood.

    ``members`` and ``probes`` number the blocks of both kinds. A member is dealt once per block of
    probes and a probe once per block of members besides.
    """
    asked = F.when(F.col("probe"), F.col("n_shingles"))
    blocks = near.groupBy("centre").agg(
        _blocks(F.sum("n_shingles"), F.count("*")).alias("_members"),
        _blocks(F.coalesce(F.sum(asked), F.lit(0)), F.count(asked)).alias("_probes"),
    ).checkpoint()

    def places(count: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int"), F.sequence(F.lit(0), F.col(count) - 1)

    (member, members), (probe, probes) = places("_members"), places("_probes")
    as_member = F.transform(probes, lambda k: F.struct(member.alias("members"), k.alias("probes"), F.lit(False).alias("probe")))
    as_probe = F.transform(members, lambda k: F.struct(k.alias("members"), probe.alias("probes"), F.lit(True).alias("probe")))
    dealt = F.when(F.col("probe"), F.concat(as_probe, as_member)).otherwise(as_member)
    return near.join(blocks, "centre").select("centre", "doc_id", F.inline(dealt))


def _links(near: DataFrame, docs: DataFrame) -> DataFrame:
    """Verified links between the probes and the other members of each neighbourhood."""
    sets = docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles binary")
    groups = _in_blocks(near).join(sets, "doc_id").groupBy("centre", "members", "probes")
    return groups.applyInPandas(verified_links, "src long, dst long").checkpoint()


def _all_links(near: DataFrame, docs: DataFrame) -> DataFrame:
    to_centre = _links(near.withColumn("probe", F.col("doc_id") == F.col("centre")), docs)
    settled = to_centre.select(F.col("src").alias("centre"), F.col("dst").alias("doc_id"))
    others = near.where("doc_id <> centre").join(settled, ["centre", "doc_id"], "left_anti").select("centre", "doc_id").checkpoint()
    open_groups = near.join(others.select("centre").distinct(), "centre", "left_semi")
    probes = others.withColumn("probe", F.lit(True))
    rest = open_groups.join(probes, ["centre", "doc_id"], "left").withColumn("probe", F.coalesce("probe", F.lit(False)))
    return to_centre.unionByName(_links(rest.checkpoint(), docs))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Two documents are linked when their sets of distinct five-word shingles (lower-cased, split at
    ASCII white space) have a Jaccard similarity of at least 0.75. ``component_id`` is the smallest
    id reachable over links. A text of one to four words is one shingle. Null, empty and blank
    texts have no shingles, are linked with nothing and are kept. A row without an id has a null
    component and is kept. Repeated rows get equal results. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"
    ).checkpoint()
    known = signed.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    near = _neighbourhoods(classes)
    links = _all_links(near, docs)
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    labels = (
        classes.select("set_key", "doc_id")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("set_key", F.coalesce("component", "doc_id").alias("_component"))
        .checkpoint()
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(labels, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, base_dir))
