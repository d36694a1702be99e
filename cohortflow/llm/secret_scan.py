"""Secrets in documents: a keyword automaton first, anchored patterns at its hits, then checksums.

One Aho-Corasick pass finds every keyword of every kind. A kind's pattern is tried only where one of
its keywords starts, so text without keywords costs no pattern matching. Long hexadecimal strings
have no keyword and are found directly. Access tokens of code hosts carry a CRC-32 of their random
part; a candidate with a wrong checksum is no token.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.text import code_points, read_documents, text_bytes, text_slices

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
#: Per kind: its keywords in lower case, and its pattern, anchored at the keyword.
ANCHORED = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    ),
    "access": (("akia",), re.compile(rb"AKIA[A-Z0-9]+")),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])")),
    "npm": (("npm_",), re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])")),
}
HEX = re.compile(rb"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(random_part: bytes) -> bytes:
    """The six base-62 digits of the CRC-32 that end a code host's access token."""
    rest, digits = zlib.crc32(random_part), bytearray()
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits.insert(0, _BASE62[digit])
    return bytes(digits)


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= MIN_VALUE
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    return token_checksum(match[1][:-6]) == match[1][-6:]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _) in ANCHORED.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(raw: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in UTF-8 text, in bytes, by start and then kind.

    Matches of one kind don't overlap: after a match, even one that fails its check, the search for
    that kind goes on behind it.
    """
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(raw)]
    behind = dict.fromkeys(ANCHORED, 0)
    for last, (kind, length) in _automaton().iter(raw.lower().decode("latin-1")):
        start = last - length + 1
        if start >= behind[kind] and (match := ANCHORED[kind][1].match(raw, start)):
            behind[kind] = match.end()
            if _accepted(kind, match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        found = []
        for begin, end in zip(offsets[:-1], offsets[1:]):
            spans = find_secrets(data[begin:end].tobytes())
            if spans:
                at = code_points(data[begin:end])
                spans = [{"kind": kind, "start": int(at[a]), "end": int(at[b])} for a, b, kind in spans]
            found.append(spans)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, type=kind)})


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs(doc_id, text)``.

    ``secrets`` lists the kind, start and end (in characters, end exclusive) of every secret in the
    whole text. Null and empty texts have none. Other columns are ignored; repeated rows get equal
    results.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(_scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column("secrets").to_pylist()
        joined = lambda spans: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)
        columns = {"doc_id": batch.column("doc_id")}
        for kind in BASE_KINDS:
            columns[f"n_{kind}"] = pa.array([sum(s["kind"] == kind for s in spans) for spans in every], type=pa.int64())
        base = [joined(s for s in spans if s["kind"] in BASE_KINDS) for spans in every]
        columns["base_sha256"] = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], type=pa.string())
        columns["spans"] = pa.array([joined(spans) for spans in every], type=pa.string())
        yield pa.record_batch(columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets of every row of the ``documents`` table."""
    return scan_secrets(read_documents(spark, base_dir)).mapInArrow(
        _digest, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
