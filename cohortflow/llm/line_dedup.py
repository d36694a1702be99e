"""Lines that repeat across documents, removed everywhere but in the first document that holds them.

Line hashes are range-partitioned together with document and position and sorted within partitions,
so equal lines follow each other with their first document in front, and a task streams over them
with constant memory. A line that fills several partitions is no exception: each partition reports
its first and last line, and these few reports settle where such a line occurred first. The result
is a compressed bitmap of kept lines per document; text never takes part in the sort.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import read_documents, text_slices

MIN_CHARACTERS = 10
_BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The hash by which lines are compared, or None for a line too short to count."""
    key = line.strip(_BLANK).lower()
    if len(key) < MIN_CHARACTERS or len(key) < 4 * MIN_CHARACTERS and len(key.decode("utf-8", "replace")) < MIN_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        keys, ids, places = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            for place, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                if key := line_key(line):
                    keys.append(key)
                    ids.append(doc_id)
                    places.append(place)
        yield pa.record_batch(
            {"key": pa.array(keys, pa.binary()), "doc_id": pa.array(ids, pa.int64()), "line": pa.array(places, pa.int32())}
        )


def _later_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows sorted by key, document and line.

    Rows with a key are open questions: lines of the partition's first key in the first document
    that has it here. Rows without a line report the first document of the first and last key.
    """
    schema = pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("line", pa.int32())])
    first = current = owner = None
    for batch in batches:
        out = []
        for key, doc_id, line in zip(*(batch.column(c).to_pylist() for c in schema.names)):
            if key != current:
                if first is None:
                    first = key
                    out.append((key, doc_id, None))
                current, owner = key, doc_id
            if doc_id != owner:
                out.append((None, doc_id, line))
            elif key == first:
                out.append((key, doc_id, line))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out) if out else ((), (), ()), schema)], schema=schema)
    if current is not None and current != first:
        yield pa.record_batch([pa.array([v], f.type) for v, f in zip((current, owner, None), schema)], schema=schema)


def _bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            dropped = np.asarray(lines.values)
            kept = np.ones(dropped.max() // 8 * 8 + 8, dtype=bool)
            kept[dropped] = False
            maps.append(zlib.compress(np.packbits(kept).tobytes()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept_lines": pa.array(maps, pa.binary())})


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """(doc_id, kept_lines) for the documents of ``docs(doc_id, text)`` that lose lines.

    ``kept_lines`` is a zlib-compressed bitmap with a bit per line, 1 for kept; lines after its end
    are kept. Lines are compared without white space around them and with A-Z folded; those under
    ten characters always stay. All lines of the smallest doc_id that holds a key stay. Rows without
    an id take no part, and rows with equal ids count as one document. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null")
    found = (
        docs.mapInArrow(_line_keys, "key binary, doc_id long, line int")
        .repartitionByRange("key", "doc_id", "line")
        .sortWithinPartitions("key", "doc_id", "line")
        .mapInArrow(_later_occurrences, "key binary, doc_id long, line int")
        .checkpoint()
    )
    owners = found.where("key is not null and line is null").groupBy("key").agg(F.min("doc_id").alias("owner"))
    settled = found.where("key is not null and line is not null").join(owners, "key").where("doc_id <> owner")
    dropped = found.where("key is null").select("doc_id", "line").unionByName(settled.select("doc_id", "line"))
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "doc_id long, kept_lines binary")


def kept_text(text: str, kept_lines: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its number of lines and the number dropped."""
    lines = text.split("\n")
    if kept_lines is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept_lines), dtype=np.uint8))[: len(lines)]
    dropped = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(line for i, line in enumerate(lines) if i not in dropped), len(lines), len(dropped)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with the lines removed that an earlier document has; all rows and columns stay."""
    columns = docs.columns
    at = columns.index("text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            pairs = zip(batch.column("text"), batch.column("kept_lines"))
            texts = [t.as_py() if k.as_py() is None else kept_text(t.as_py(), k.as_py())[0] for t, k in pairs]
            yield batch.select(columns).set_column(at, "text", pa.array(texts, batch.schema.field("text").type))

    return docs.join(line_bitmaps(docs), "doc_id", "left").mapInArrow(cut, docs.schema)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [kept_text(t.as_py() or "", k.as_py()) for t, k in zip(batch.column("text"), batch.column("kept_lines"))]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_lines": pa.array([n for _, n, _ in rows], pa.int64()),
                "n_dropped": pa.array([n for _, _, n in rows], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t, _, _ in rows], pa.string()),
            }
        )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of the remaining text of every row of the ``documents`` table."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return docs.join(line_bitmaps(docs), "doc_id", "left").mapInArrow(
        _digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )
