"""Ranked lexical search: the documents that best match each of many query texts.

Documents are reduced to the terms that some query has. Each task lines these short vectors up with
frequent terms first and sorts them, which is the order of a prefix tree: documents that share their
frequent terms stand side by side. The tree's subtrees are runs of this order, cut down to a few dozen
documents. Each keeps, per term, the largest count in any of its documents, and its smallest length
norm. Together they bound the score of every document below it. A query walks the tree depth first,
skips each subtree whose bound can't reach its best results so far, and scores the documents of the rest.

All scores are exact, and no document is left out: a subtree is skipped only if its bound proves that
nothing below it can enter the result. Tasks return their best documents per query, and the best of these
win. Queries are taken in blocks of bounded size, so any number of them fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.text import find_words, read_documents, text_bytes, text_slices

TOP = 20
#: Bytes of query text handled in one pass over the documents.
BLOCK_BYTES = 200_000
#: A tree is full when it has this many documents or terms of documents.
TREE_DOCUMENTS, TREE_TERMS = 20_000, 1_000_000
#: Documents of a subtree that is not divided further.
LEAF_DOCUMENTS = 32

#: Everything but digits, letters and non-ASCII characters.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False


class Vectors(NamedTuple):
    """Documents as runs of (term, count) pairs: ids, lengths, where each run starts, terms and counts."""

    ids: np.ndarray
    lengths: np.ndarray
    begins: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class Queries(NamedTuple):
    """Hashes in order of all terms of some queries; per query its id, its terms' places and their repeats."""

    hashes: np.ndarray
    queries: list[tuple[int | None, np.ndarray, np.ndarray]]


def read_queries(ids: list[int | None], texts: list[str | None]) -> Queries:
    words = find_words(*text_bytes(pa.array(texts, pa.string())), separators=SEPARATORS)
    hashes, places = np.unique(words.hashes, return_inverse=True)
    parts = np.split(places, np.cumsum(words.counts)[:-1])
    return Queries(hashes, [(item, *np.unique(part, return_counts=True)) for item, part in zip(ids, parts)])


def _vectors(batch: pa.RecordBatch, known: np.ndarray) -> Vectors:
    """The rows of ``batch(doc_id, text)``, reduced to ``known`` terms."""
    words = find_words(*text_bytes(batch.column("text")), separators=SEPARATORS)
    place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
    asked = known[place] == words.hashes if len(known) else np.zeros(len(place), dtype=bool)
    pairs, counts = np.unique(words.rows[asked] * np.int64(len(known)) + place[asked], return_counts=True)
    rows, terms = np.divmod(pairs, max(len(known), 1))
    return Vectors(batch.column("doc_id").to_numpy(zero_copy_only=False), words.counts, np.searchsorted(rows, np.arange(len(words.counts) + 1)), terms, counts)


def _statistics(known: np.ndarray) -> Callable:
    """Documents per known term; -1 stands for all documents with terms, -2 for the terms of all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, dtype=np.int64)
        for batch in text_slices(batches):
            vectors = _vectors(batch, known)
            total += np.bincount(vectors.terms + 2, minlength=len(total))
            total[1] += np.count_nonzero(vectors.lengths)
            total[0] += vectors.lengths.sum()
        yield pa.record_batch({"term": pa.array(np.arange(len(total)) - 2), "n": pa.array(total)})

    return count


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that ``holding`` of all documents have."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)


def _saturated(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)


class DocumentTree:
    """A prefix tree over documents, most frequent terms first, with score bounds for its subtrees."""

    def __init__(self, vectors: Vectors, norms: np.ndarray, frequency: np.ndarray) -> None:
        rank = np.empty(len(frequency), dtype=np.int64)
        rank[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        size = np.diff(vectors.begins)
        owner = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((rank[vectors.terms], owner))
        ranks = rank[vectors.terms][order]
        paths = [ranks[a:b].astype(">u4").tobytes() for a, b in zip(vectors.begins, vectors.begins[1:])]
        line = sorted(range(len(paths)), key=paths.__getitem__)
        self._paths = [paths[i] for i in line]
        line = np.array(line, dtype=np.int64)
        take = np.concatenate([order[vectors.begins[i] : vectors.begins[i + 1]] for i in line])
        self.ids, self._norms = vectors.ids[line], norms[line]
        self._begins = np.concatenate(([0], np.cumsum(size[line])))
        self._terms, self._counts = vectors.terms[take], vectors.counts[take]
        self._scores = _saturated(self._counts, np.repeat(self._norms, size[line]))
        #: Subtrees in depth-first order: first and last document, and the next subtree outside this one.
        self._nodes: list[list[int]] = []
        self._grow()
        self._bounds = self._bound(len(frequency))

    def _grow(self) -> None:
        """Divide the line of documents wherever paths part, until few documents are left."""
        waiting = [(0, len(self._paths), 0, False)]
        while waiting:
            begin, end, depth, leaf = waiting.pop()
            if begin < 0:
                self._nodes[depth][2] = len(self._nodes)
                continue
            first, last = self._paths[begin], self._paths[end - 1]
            leaf = leaf or end - begin <= LEAF_DOCUMENTS or first == last
            node = len(self._nodes)
            self._nodes.append([begin, end, node + 1, leaf])
            if leaf:
                continue
            while first[4 * depth : 4 * depth + 4] == last[4 * depth : 4 * depth + 4]:
                depth += 1
            waiting.append((-1, -1, node, False))
            waiting.extend(reversed(self._branches(begin, end, depth)))

    def _branches(self, begin: int, end: int, depth: int) -> list[tuple[int, int, int, bool]]:
        """Subtrees that part at ``depth``; neighbours with few documents share a leaf."""
        found, at = [], begin
        while at < end:
            after = self._end_of_branch(at, end, depth)
            if after - at > LEAF_DOCUMENTS:
                if begin < at:
                    found.append((begin, at, depth, True))
                found.append((at, after, depth, False))
                begin = after
            elif after - begin > LEAF_DOCUMENTS:
                found.append((begin, after, depth, True))
                begin = after
            at = after
        return found if begin == end else [*found, (begin, end, depth, True)]

    def _end_of_branch(self, begin: int, end: int, depth: int) -> int:
        """End of the documents from ``begin`` on that have the same term at ``depth``."""
        step = self._paths[begin][4 * depth : 4 * depth + 4]
        low, high = begin + 1, end
        while low < high:
            middle = (low + high) // 2
            if self._paths[middle][4 * depth : 4 * depth + 4] == step:
                low = middle + 1
            else:
                high = middle
        return low

    def _bound(self, terms: int) -> np.ndarray:
        """Per subtree and term, what the largest count would score with the smallest norm."""
        most = np.zeros((len(self._nodes), terms), dtype=np.int32)
        least = np.zeros(len(self._nodes), dtype=np.int64)
        for node, (begin, end, _, leaf) in enumerate(self._nodes):
            least[node] = self._norms[begin:end].min()
            if leaf:
                part = slice(self._begins[begin], self._begins[end])
                np.maximum.at(most[node], self._terms[part], np.minimum(self._counts[part], 2**31 - 1).astype(np.int32))
        for node in range(len(self._nodes) - 1, -1, -1):
            child, after = node + 1, self._nodes[node][2]
            while child < after:
                np.maximum(most[node], most[child], out=most[node])
                child = self._nodes[child][2]
        for node in range(len(most)):
            found = np.flatnonzero(most[node])
            most[node, found] = _saturated(most[node, found].astype(np.int64), least[node])
        return most

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int, floor: int = 0) -> list[tuple[int, int]]:
        """The ``top`` best (score, id) with a score above 0 and of ``floor`` at least, ties by ascending id."""
        bounds = (self._bounds[:, terms] @ weights).tolist()
        weight = np.zeros(self._bounds.shape[1], dtype=np.int64)
        weight[terms] = weights
        found: list[tuple[int, int]] = []
        node, floor = 0, max(floor, 1)
        while node < len(bounds):
            begin, end, after, leaf = self._nodes[node]
            if bounds[node] < floor:
                node = after
                continue
            node += 1
            if not leaf:
                continue
            own = self._begins[begin : end + 1]
            part = slice(own[0], own[-1])
            scores = np.add.reduceat(self._scores[part] * weight[self._terms[part]], own[:-1] - own[0])
            good = np.flatnonzero(scores >= floor)
            if len(good):
                found += zip(scores[good].tolist(), self.ids[begin:end][good].tolist())
                if len(found) > top:
                    found = sorted(found, key=_best_first)[:top]
                    floor = max(floor, found[-1][0])
        return sorted(found, key=_best_first)[:top]


def _best_first(result: tuple[int, int]) -> tuple[int, int]:
    return -result[0], result[1]


def _trees(batches: Iterable[pa.RecordBatch], known: np.ndarray, documents: int, terms: int, frequency: np.ndarray) -> Iterator[DocumentTree]:
    """Trees over all documents with a known term, each of a bounded size."""
    held: list[Vectors] = []

    def plant() -> DocumentTree:
        size = np.concatenate([np.diff(v.begins) for v in held])
        ids, lengths, found, counts = (np.concatenate([getattr(v, c) for v in held]) for c in ("ids", "lengths", "terms", "counts"))
        norms = 75 + (25 * lengths.astype(np.int64) * documents) // terms
        begins = np.concatenate(([0], np.cumsum(size[size > 0])))
        return DocumentTree(Vectors(ids[size > 0], lengths[size > 0], begins, found, counts), norms[size > 0], frequency)

    for batch in text_slices(batches):
        held.append(_vectors(batch, known))
        if sum(len(v.ids) for v in held) >= TREE_DOCUMENTS or sum(len(v.terms) for v in held) >= TREE_TERMS:
            yield plant()
            held = []
    if any(len(v.terms) for v in held):
        yield plant()


def _searched(queries: Queries, documents: int, terms: int, frequency: np.ndarray, top: int) -> Callable:
    weights = term_weights(documents, frequency)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.queries]
        for tree in _trees(batches, queries.hashes, documents, terms, frequency):
            for number, (_, places, repeats) in enumerate(queries.queries):
                so_far = best[number]
                floor = so_far[-1][0] if len(so_far) == top else 0
                best[number] = sorted(so_far + tree.best(places, weights[places] * repeats, top, floor), key=_best_first)[:top]
        rows = [(number, doc, score) for number, found in enumerate(best) for score, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, ids: list[int | None], texts: list[str | None], top: int) -> DataFrame | None:
    spark = docs.sparkSession
    queries = read_queries(ids, texts)
    totals = docs.mapInArrow(_statistics(queries.hashes), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(queries.hashes) + 2, dtype=np.int64)
    counts[totals["term"].to_numpy(dtype=np.int64) + 2] = totals["n"].to_numpy(dtype=np.int64)
    terms, documents, frequency = int(counts[0]), int(counts[1]), counts[2:]
    search = _searched(queries, documents, terms, frequency, top)
    found = docs.where("doc_id is not null").mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(ids)), "query long, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best rows of ``docs(doc_id, text)`` for every item.

    Each row of ``items(item_id, text)`` is a query; rows that repeat both columns count once. Terms are
    runs of ASCII letters and digits and of other characters beyond ASCII, with A-Z lower-cased. Rare terms
    weigh more, further occurrences in a document count less, and long documents are marked down. Documents
    without a common term are not returned, so null and empty texts never are, and an item without terms has
    no rows. Equal scores rank by ascending id. Documents without an id shape the weights but are not
    returned; repeated ones take a rank each. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    items = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").where("text is not null").distinct().checkpoint()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        rows = numbered.where(F.col("_block") == block).orderBy("item_id", "text").collect()
        if rows:
            found.append(_search_block(docs, [r.item_id for r in rows], [r.text for r in rows], top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the whole ``documents`` table that come closest to each ``benchmark`` item."""
    return ranked_search(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
