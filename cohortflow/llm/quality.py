"""Quality rules: how far a document's characters and common words stray from its language.

Each language's reference is measured over all its texts, each counted once however many copies it
has: the mix of character classes, and the share of each common word. Texts whose smallest shingle hash
is equal count as copies, which they are in proportion to the wording they share. So a page that stands
in the table a thousand times, each time with another date, can't become the measure of its language. A document is compared with both by Jensen-Shannon distance. Prose stays
near its reference; tables, shouting, markup and word salad don't. Short documents say too little
and are exempt. Plain rules on length and on repeated passages apply besides.

A word is common if it makes up at least one in 200 of the words of a language's different texts.
Copies only add to a word's count, so candidates are the words that reach this number in all texts,
copies included. They are found from counts that each task cuts off at a tenth of it, which can hide
no common word, and are then counted exactly, in one text of each set of copies; so the references don't depend on
how the table is stored, and only candidates ever reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import BLANK, Words, find_words, mix, read_documents, shingles, text_bytes, text_slices

COMMON_SHARE = 0.005
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
JUDGED_WORDS = 50
#: Few words stray by chance, so 1 / sqrt(words) is added to the second limit.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.24

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEWLINE = np.arange(256) == 10
#: Class of each byte that starts a character: white space, a-z, A-Z, digit, other ASCII, non-ASCII; 6 continues one.
_CLASSES = np.full(256, 4, dtype=np.uint8)
_CLASSES[BLANK] = 0
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = 1, 2, 3
_CLASSES[128:192], _CLASSES[192:] = 6, 5
CHARACTER_CLASSES = 6


class Reference(NamedTuple):
    """Character-class counts of a language, its common words' hashes in order, and their counts, others last."""

    characters: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def language(column: Column) -> Column:
    """A two- or three-letter language code in lower case; ``und`` for anything else."""
    code = F.lower(column.cast("string"))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise("und")


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _character_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = _CLASSES[data]
    return np.stack([_per_row(classes == c, offsets) for c in range(CHARACTER_CLASSES)], axis=1)


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts.to_pylist()], pa.binary())


def _wordings(words: Words) -> np.ndarray:
    """The smallest shingle hash of each row, which near copies mostly share; 0 without words."""
    values, number = shingles(words)
    smallest = np.zeros(len(number), dtype=np.uint64)
    filled = number > 0
    if filled.any():
        smallest[filled] = np.minimum.reduceat(values, (np.cumsum(number) - number)[filled])
    return smallest.view(np.int64)


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = find_words(*text_bytes(batch.column("text")), lower=False)
        yield pa.record_batch(
            {"lang": batch.column("lang"), "wording": pa.array(_wordings(words)), "n": pa.array(words.counts, pa.int64())}
        )


def _frequent(least: dict[str, float]) -> Callable:
    """Counts of the words that make up at least a share ``least`` of a language's words in a run of rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(*text_bytes(batch.column("text")), lower=False)
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            for code in np.unique(languages):
                hashes = words.hashes[(languages == code)[words.rows]]
                keys, counts = np.unique(hashes, return_counts=True)
                often = counts >= least[code] * len(hashes)
                yield pa.record_batch(
                    {"lang": pa.array([code] * often.sum(), pa.string()), "key": pa.array(keys[often].view(np.int64)), "n": pa.array(counts[often], pa.int64())}
                )

    return count


def _text_counts(candidates: dict[str, np.ndarray]) -> Callable:
    """Per text, the counts of its candidates by their places, then of all its words and of its character classes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words, characters = find_words(data, offsets, lower=False), _character_counts(data, offsets)
            totals, wordings = np.column_stack((words.counts, characters)), pa.array(_wordings(words))
            languages, digests = np.array(batch.column("lang").to_pylist(), dtype=object), _digests(batch.column("text"))
            for code in np.unique(languages):
                known, rows = candidates.get(code, np.zeros(0, dtype=np.uint64)), np.flatnonzero(languages == code)
                mine = (languages == code)[words.rows]
                bins, width = _word_bins(words.hashes[mine], known), len(known) + totals.shape[1]
                at = np.searchsorted(rows, words.rows[mine]) * width + bins
                at, n = np.unique(at[bins < len(known)], return_counts=True)
                fixed = np.arange(len(rows))[:, None] * width + np.arange(len(known), width)
                at, n = np.concatenate((at, fixed.ravel())), np.concatenate((n, totals[rows].ravel()))
                order = np.argsort(at)
                begin = pa.array(np.searchsorted(at[order], np.arange(len(rows) + 1) * width), pa.int32())
                yield pa.record_batch(
                    {
                        "lang": pa.array([code] * len(rows), pa.string()),
                        "wording": wordings.take(pa.array(rows)),
                        "digest": digests.take(pa.array(rows)),
                        "places": pa.ListArray.from_arrays(begin, pa.array(at[order] % width, pa.int32())),
                        "counts": pa.ListArray.from_arrays(begin, pa.array(n[order], pa.int64())),
                    }
                )

    return count


def _word_bins(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each hash in sorted ``words``; their number for all others."""
    if not len(words):
        return np.zeros(len(hashes), dtype=np.int64)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place, len(words))


def _candidates(docs: DataFrame) -> dict[str, np.ndarray]:
    """Per language, hashes in order of all words that may be common in its distinct texts."""
    sizes = docs.mapInArrow(_sizes, "lang string, wording long, n long").groupBy("lang", "wording")
    sizes = sizes.agg(F.min("n").alias("once"), F.sum("n").alias("all")).groupBy("lang").agg(F.sum("once").alias("once"), F.sum("all").alias("all"))
    sizes = sizes.toPandas().set_index("lang")
    least = (COMMON_SHARE / 10 * sizes["once"] / sizes["all"].clip(lower=1)).to_dict()
    needed = [(code, float(COMMON_SHARE * 0.9 * n)) for code, n in sizes["once"].items()]
    needed = docs.sparkSession.createDataFrame(needed, "lang string, needed double")
    counts = docs.mapInArrow(_frequent(least), "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    rows = counts.join(F.broadcast(needed), "lang").where("n >= needed").select("lang", "key").toPandas()
    return {code: np.sort(keys.to_numpy(dtype=np.int64).view(np.uint64)) for code, keys in rows.groupby("lang")["key"]}


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """References of all languages of ``docs(text, lang)``, measured over one text of each set of copies."""
    candidates = _candidates(docs)
    texts = docs.mapInArrow(_text_counts(candidates), "lang string, wording long, digest binary, places array<int>, counts array<long>")
    texts = texts.groupBy("lang", "wording").agg(F.min_by(F.arrays_zip("places", "counts"), "digest").alias("counted"))
    exact = texts.select("lang", F.inline("counted")).groupBy("lang", "places").agg(F.sum("counts").alias("n")).toPandas()
    references = {}
    for code, rows in exact.groupby("lang"):
        known = candidates.get(code, np.zeros(0, dtype=np.uint64))
        n = np.zeros(len(known) + 1 + CHARACTER_CLASSES, dtype=np.int64)
        n[rows["places"].to_numpy()] = rows["n"].to_numpy()
        words, total, characters = n[: len(known)], n[len(known)], n[len(known) + 1 :]
        common = words >= COMMON_SHARE * total
        references[code] = Reference(characters, known[common], np.append(words[common], total - words[common].sum()))
    return references


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of ``counts`` from ``reference``; 0 for empty rows."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1)), 0.0)


def _repeated_words(words: Words) -> np.ndarray:
    """Per row, the words that lie in a window of eight words found twice or more in the text."""
    windows, number = shingles(words, REPEAT_WINDOW)
    rows = np.repeat(np.arange(len(number)), number)
    codes = pd.factorize(mix(windows + rows.astype(np.uint64)))[0]
    again = np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, dtype=bool)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
    begin = (place + np.repeat(np.cumsum(words.counts) - words.counts, number))[again]
    change = np.zeros(len(words.hashes) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + REPEAT_WINDOW, -1)
    inside = np.cumsum(change)[: len(words.hashes)] > 0
    return np.bincount(words.rows[inside], minlength=len(words.counts))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    lines = find_words(data, offsets, separators=_NEWLINE, lower=False)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    later = pd.Series(mix(lines.hashes[filled] + lines.rows[filled].astype(np.uint64))).duplicated().to_numpy()
    return np.bincount(lines.rows[filled][later], minlength=len(words.counts))


def _judged(references: dict[str, Reference]) -> Callable:
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words, characters = find_words(data, offsets, lower=False), _character_counts(data, offsets)
            languages = np.array(batch.column("lang").to_pylist(), dtype=object)
            by_character, by_word = np.zeros(len(languages)), np.zeros(len(languages))
            for code in np.unique(languages):
                reference, rows = references[code], np.flatnonzero(languages == code)
                by_character[rows] = divergence(characters[rows], reference.characters)
                bins, mine = len(reference.counts), np.isin(words.rows, rows)
                at = np.searchsorted(rows, words.rows[mine]) * bins + _word_bins(words.hashes[mine], reference.words)
                by_word[rows] = divergence(np.bincount(at, minlength=len(rows) * bins).reshape(-1, bins), reference.counts)
            repeated = _repeated_words(words)
            failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words.counts)
            strays = by_character > MAX_CHARACTER_DISTANCE
            strays |= by_word > MAX_WORD_DISTANCE + 1 / np.sqrt(np.maximum(words.counts, 1))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(words.counts, pa.int64()),
                    "word_chars": pa.array(characters[:, 1:].sum(axis=1), pa.int64()),
                    "n_symbols": pa.array(_per_row(_SYMBOLS[data], offsets), pa.int64()),
                    "n_dup_lines": pa.array(_repeated_lines(data, offsets, words), pa.int64()),
                    "n_repeat_words": pa.array(repeated, pa.int64()),
                    "base_failed": pa.array(failed),
                    "character_distance": pa.array(by_character),
                    "word_distance": pa.array(by_word),
                    "kept": pa.array(~failed & ~(strays & (words.counts >= JUDGED_WORDS))),
                }
            )

    return judge


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every row of ``docs(doc_id, text, lang)``.

    Texts under 20 words, null and empty ones included, and texts with over 30 % of their words in
    repeated eight-word windows fail. Others of 50 words or more are dropped when they stray too far
    from their language. Rows without a proper language code share one reference. Repeated rows get
    equal verdicts; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), language(F.col("lang")).alias("lang"))
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, character_distance double, word_distance double, kept boolean"
    )
    return docs.mapInArrow(_judged(language_references(docs)), schema)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, lang, ...)`` that ``judge_quality`` keeps, with all their columns."""
    columns = docs.columns
    coded = docs.withColumn("_language", language(F.col("lang")))
    judge = _judged(language_references(coded.select(F.col("text").cast("string"), F.col("_language").alias("lang"))))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = pa.record_batch({c: batch.column(k) for c, k in (("doc_id", "doc_id"), ("text", "text"), ("lang", "_language"))})
            kept = pa.chunked_array([v.column("kept") for v in judge([judged])], pa.bool_()).combine_chunks()
            yield batch.filter(kept).select(columns)

    return coded.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts on every row of the ``documents`` table."""
    return judge_quality(read_documents(spark, base_dir))
