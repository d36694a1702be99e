"""Passages that repeat across documents, found by near-equal paragraphs and followed to their ends.

Running text has no reliable paragraph marks, and a copied passage may start mid-sentence. So
paragraphs of 16 words start at anchors that the words themselves choose: of any 25 consecutive
starting places, the one whose first shingle has the smallest hash. Equal passages get equal anchors
wherever they stand, and one of 40 words or more holds at least one whole paragraph.

Min-max hashing gives each paragraph a band of two slots, the smallest and the largest hash of its five-word
shingles. Paragraphs meet the smallest document of their band. Neighbouring meetings with the same
document form a run. At both ends of a run the words of the two documents are compared, from inside the
run outwards: the passage ends where further words cost more than they bring, with a changed word costing
as much as four equal ones. That is its edit distance without insertions; a passage goes on behind an inserted word as
a run of its own. Passages of 40 words or more count. Documents that share one are linked, and links form components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import find_words, mix, read_documents, shingles, text_bytes, text_slices
from cohortflow.operators.graph import connected_components

PARAGRAPH_WORDS, SHINGLE_WORDS, PASSAGE_WORDS = 16, 5, 40
#: Starting places of the paragraphs that lie wholly in the shortest passage that counts: one of them is an anchor.
ANCHOR_SPREAD = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
#: Words compared at each end of a run, its outermost shingle included. Equal words beyond the rest would
#: hold another anchor, so an exact passage never ends further out.
EDGE_WORDS = 64
CHANGED_WORD_COST = 4
_PLACE_BITS = np.uint64(25)


def _anchors(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Chosen starting places, given the hash of each place's first shingle and the places per row."""
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    marked = (first & ~mask) | np.arange(len(first), dtype=np.uint64)
    smallest, width = marked, 1
    while 2 * width <= ANCHOR_SPREAD:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    rest = ANCHOR_SPREAD - width
    smallest = np.minimum(smallest[: len(smallest) - rest], smallest[rest:])
    rows = np.repeat(np.arange(len(number)), number)
    whole = rows[: len(smallest)] == rows[len(rows) - len(smallest) :]
    filled = number > 0
    begin = (np.cumsum(number) - number)[filled]
    short = np.minimum.reduceat(marked, begin)[number[filled] < ANCHOR_SPREAD]
    return np.unique(np.concatenate((smallest[whole], short)) & mask).astype(np.int64)


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band, document and first word of the smallest shingle of every paragraph; ``lead`` marks a band's first in its document."""
    inner = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
    for batch in text_slices(batches):
        words = find_words(*text_bytes(batch.column("text")))
        number = np.maximum(words.counts - PARAGRAPH_WORDS + 1, 0)
        if not number.sum():
            continue
        hashes, per_row = shingles(words, SHINGLE_WORDS)
        rows = np.repeat(np.arange(len(number)), number)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
        at = place + np.repeat(np.cumsum(per_row) - per_row, number)
        chosen = _anchors(hashes[at], number)
        permuted = mix(hashes[at[chosen][:, None] + np.arange(inner)])
        band = mix(permuted.min(axis=1) ^ mix(permuted.max(axis=1)))
        # Overlapping paragraphs can share a band. Their smallest shingle is the same place in the text, their start isn't.
        place = place[chosen] + permuted.argmin(axis=1)
        order = np.lexsort((place, band, rows[chosen]))
        rows, place, band = rows[chosen][order], place[order], band[order]
        lead = np.ones(len(order), dtype=bool)
        lead[1:] = (rows[1:] != rows[:-1]) | (band[1:] != band[:-1])
        new = lead.copy()
        new[1:] |= place[1:] != place[:-1]
        rows, place, band, lead = rows[new], place[new], band[new], lead[new]
        ids = batch.column("doc_id").take(pa.array(rows))
        yield pa.record_batch(
            [pa.array(band.view(np.int64)), ids, pa.array(place.astype(np.int32)), pa.array(lead)], names=["band", "doc_id", "place", "lead"]
        )


def _flat(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row number and fields of all entries of a column of lists of structs."""
    entries = column.flatten()
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    names = [field.name for field in entries.type]
    return rows, {name: part.to_numpy(zero_copy_only=False) for name, part in zip(names, entries.flatten())}


def _run_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both ends of every run of paragraphs that a document shares, equally spaced, with the same first document.

    ``place`` and ``first_place`` are the words in the two documents from which to compare outwards.
    """
    for batch in batches:
        rows, hit = _flat(batch.column("hits"))
        if not len(rows):
            continue
        shift = hit["place"] - hit["first_place"]
        order = np.lexsort((hit["place"], shift, hit["first"], rows))
        rows, first, shift, place = rows[order], hit["first"][order], shift[order], hit["place"][order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (first[1:] != first[:-1]) | (shift[1:] != shift[:-1]) | (np.diff(place) > EDGE_WORDS)
        begin = np.flatnonzero(new)
        start, end = place[begin], place[np.append(begin[1:], len(order)) - 1] + SHINGLE_WORDS
        for outwards, inside in ((False, start + SHINGLE_WORDS), (True, end - SHINGLE_WORDS)):
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(rows[begin])),
                    "first": pa.array(first[begin]),
                    "start": pa.array(start, pa.int32()),
                    "end": pa.array(end, pa.int32()),
                    "forward": pa.array(np.full(len(begin), outwards)),
                    "place": pa.array(inside, pa.int32()),
                    "first_place": pa.array(inside - shift[begin], pa.int32()),
                }
            )


def _edge_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short hashes of the words before or from each wanted place, nearest first; 0 beyond the ends of the text.

    Two bytes a word are enough, since an end moves by a word only when unequal words meet there by chance.
    """
    for batch in text_slices(batches):
        words = find_words(*text_bytes(batch.column("text")))
        known = np.append(np.maximum(words.hashes.astype(np.uint16), 1), np.uint16(0)).astype(np.uint16)
        rows, wanted = _flat(batch.column("wanted"))
        steps = np.arange(EDGE_WORDS)
        forward = wanted["forward"].astype(bool)
        at = wanted["place"].astype(np.int64)[:, None] + np.where(forward[:, None], steps, -1 - steps)
        inside = (at >= 0) & (at < words.counts[rows][:, None])
        begin = (np.cumsum(words.counts) - words.counts)[rows]
        found = known[np.where(inside, at + begin[:, None], len(known) - 1)]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * (2 * EDGE_WORDS)
        packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(found))])
        ids = batch.column("doc_id").take(pa.array(rows))
        yield pa.record_batch(
            [ids, pa.array(wanted["place"], pa.int32()), pa.array(forward), packed], names=["doc_id", "place", "forward", "words"]
        )


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, EDGE_WORDS)


def _reached(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each run's passage reaches: its first word ``low`` or the word after its last, ``high``."""
    for batch in batches:
        own, first = _unpacked(batch.column("words")), _unpacked(batch.column("first_words"))
        gain = np.cumsum(np.where((own == first) & (own != 0), 1, -CHANGED_WORD_COST), axis=1)
        reach = np.where(gain.max(axis=1, initial=0) > 0, gain.argmax(axis=1) + 1, 0)
        place, forward = batch.column("place").to_numpy(), batch.column("forward").to_numpy(zero_copy_only=False).astype(bool)
        yield pa.record_batch(
            [
                *[batch.column(c) for c in ("doc_id", "first", "start", "end")],
                pa.array(place - reach, pa.int32(), mask=forward),
                pa.array(place + reach, pa.int32(), mask=~forward),
            ],
            names=["doc_id", "first", "start", "end", "low", "high"],
        )


def _merged(passages: list[dict]) -> tuple[list[dict], set[int]]:
    """Spans of at least ``PASSAGE_WORDS`` words that the passages cover together, and the documents that share them."""
    groups: list[list[dict]] = []
    end = -1
    for p in sorted(passages, key=lambda p: p["low"]):
        if p["low"] > end:
            groups.append([])
        groups[-1].append(p)
        end = max(end, p["high"])
    spans, firsts = [], set()
    for group in groups:
        low, high = group[0]["low"], max(p["high"] for p in group)
        if high - low >= PASSAGE_WORDS:
            spans.append({"start": low, "end": high})
            enough = min(PASSAGE_WORDS, max(p["high"] - p["low"] for p in group))
            firsts |= {p["first"] for p in group if p["high"] - p["low"] >= enough}
    return spans, firsts


def _removed_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        merged = [_merged(passages) for passages in batch.column("passages").to_pylist()]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([sorted(f) for _, f in merged], pa.list_(pa.int64())), pa.array([s for s, _ in merged], kind)],
            names=["doc_id", "firsts", "removed"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_doc_id, n_passages, removed_words, removed) for documents that share passages.

    ``removed`` lists the spans, in words from 0 with the end exclusive, that an earlier document
    already has; it is empty for a document that only holds first occurrences. ``n_passages`` and
    ``removed_words`` count these spans and their words. ``first_doc_id`` is the smallest document
    of the component, that is of all documents linked by shared passages. Words are lower-cased and
    split at ASCII white space. Documents without a shared passage, null, empty and short texts, and rows without
    an id do not appear. Repeated rows count as one document. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null")
    paragraphs = docs.mapInArrow(_bands, "band long, doc_id long, place int, lead boolean")
    centres = (
        paragraphs.where("lead")
        .groupBy("band")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"), F.min_by("place", "doc_id").alias("first_place"))
        .where("first < _last")
        .select("band", "first", "first_place")
        .checkpoint()
    )
    hits = paragraphs.select("band", "doc_id", "place").join(centres, "band").where("doc_id <> first")
    runs = hits.groupBy("doc_id").agg(F.collect_list(F.struct("first", "first_place", "place")).alias("hits"))
    ends = runs.mapInArrow(
        _run_ends, "doc_id long, first long, start int, end int, forward boolean, place int, first_place int"
    ).checkpoint()
    asked = ends.select("doc_id", "place", "forward").union(ends.select("first", "first_place", "forward")).distinct()
    wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("place", "forward")).alias("wanted"))
    words = docs.join(wanted, "doc_id").mapInArrow(_edge_words, "doc_id long, place int, forward boolean, words binary").checkpoint()
    first_words = words.toDF("first", "first_place", "forward", "first_words")
    compared = ends.join(words, ["doc_id", "place", "forward"]).join(first_words, ["first", "first_place", "forward"])
    passages = (
        compared.mapInArrow(_reached, "doc_id long, first long, start int, end int, low int, high int")
        .groupBy("doc_id", "first", "start", "end")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "low", "high")).alias("passages"))
    )
    removed = passages.mapInArrow(
        _removed_spans, "doc_id long, firsts array<long>, removed array<struct<start: long, end: long>>"
    ).where("size(removed) > 0").checkpoint()
    links = removed.select(F.col("doc_id").alias("src"), F.explode("firsts").alias("dst"))
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    spans = F.coalesce("removed", F.array().cast("array<struct<start: long, end: long>>"))
    return groups.join(removed.withColumnRenamed("doc_id", "id"), "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("component").alias("first_doc_id"),
        F.size(spans).cast("long").alias("n_passages"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("removed_words"),
        spans.alias("removed"),
    )


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of the whole ``documents`` table that share passages."""
    return repeated_passages(read_documents(spark, base_dir))
