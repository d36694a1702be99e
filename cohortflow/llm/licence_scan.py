"""Licences and licence notices in documents, found by matching statistics against all notices at once.

One generalised suffix automaton holds every run of words of every notice. A document streams
through it and gets, at each word, the longest run ending there that some notice contains. Long runs
are then chained per notice, in the order in which they stand in both texts, and the share of the
notice that a chain covers is its score. Rewrapped, truncated and slightly edited notices still
score high. Only stretches made of notice words pass through the automaton; any other word resets it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.licence_notices import NOTICES, PHRASES, licence_texts
from cohortflow.llm.text import Words, find_words, hash_words, read_documents, text_bytes, text_slices

MIN_MATCH = 4
MAX_GAP = 12
MIN_COVERED = 0.75

#: Everything but digits, letters and non-ASCII characters.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False


class SuffixAutomaton:
    """All runs of several word sequences, with the places where each run ends."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for place, word in enumerate(sequence):
                state = self._extend(state, word, ends)
                ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]

    def _state(self, length: int, link: int, follow: dict[int, int], ends: list[set]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        ends.append(set())
        return len(self.length) - 1

    def _split(self, parent: int, word: int, ends: list[set]) -> int:
        """The state of exactly the parent's longest run and ``word``."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]), ends)
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int, ends: list[set]) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._state(self.length[last] + 1, 0, {}, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def longest_matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each match that the next word does not extend."""
        state = length = 0
        for place, word in enumerate(words):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            follow = self.next[state].get(word)
            state, length = (follow, length + 1) if follow is not None else (0, 0)
            if before[1] and length <= before[1]:
                yield place, before[1], before[0]
        if length:
            yield len(words), length, state


class NoticeFinder:
    """Scores word sequences against licence notices and full licence texts."""

    def __init__(self, notices: Sequence[tuple[str, str]] | None = None) -> None:
        notices = NOTICES + licence_texts() if notices is None else notices
        hashed = [find_words(*text_bytes(pa.array([text])), separators=SEPARATORS).hashes for _, text in notices]
        self.labels = [label for label, _ in notices]
        self.sizes = [len(h) for h in hashed]
        self.known = np.unique(np.concatenate(hashed))
        self._automaton = SuffixAutomaton([np.searchsorted(self.known, h).tolist() for h in hashed])

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word that some notice has, else -1."""
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, place, -1)

    def covered(self, runs: Iterable[tuple[int, list[int]]]) -> dict[str, tuple[float, int, int]]:
        """Per label, the covered share of a notice by its best chain, and the words from which and up to which it runs.

        ``runs`` are (start, words) stretches in text order.
        """
        matches = defaultdict(list)
        for start, words in runs:
            for end, length, state in self._automaton.longest_matches(words):
                if length >= MIN_MATCH:
                    for notice, last in self._automaton.ends[state]:
                        matches[notice].append((start + end - length, start + end, last + 1 - length, last + 1))
        best: dict[str, tuple[float, int, int]] = {}
        for notice, found in matches.items():
            label = self.labels[notice]
            covered = chain_begin = text_end = notice_end = 0
            for begin, end, notice_begin, notice_stop in found:
                if not covered or begin > text_end + MAX_GAP or notice_stop <= notice_end:
                    covered = notice_end = 0
                    chain_begin = begin
                covered += notice_stop - max(notice_begin, notice_end)
                text_end, notice_end = end, notice_stop
                share = covered / self.sizes[notice]
                if label not in best or share > best[label][0]:
                    best[label] = share, chain_begin, end
        return best


def _stretches(codes: np.ndarray, words: Words) -> dict[int, list[tuple[int, list[int]]]]:
    """Per row, the stretches of at least ``MIN_MATCH`` words that all stand in notices."""
    inside = np.concatenate(([False], codes >= 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    found = defaultdict(list)
    for begin, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2)).ravel() >= MIN_MATCH].tolist():
        cuts = np.flatnonzero(np.diff(words.rows[begin:end])) + begin + 1
        for a, b in zip([begin, *cuts.tolist()], [*cuts.tolist(), end]):
            if b - a >= MIN_MATCH:
                found[int(words.rows[a])].append((a, codes[a:b].tolist()))
    return found


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    n = len(words.hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    fits = words.rows[:n] == words.rows[len(phrase) - 1 :]
    for i, word in enumerate(phrase):
        fits &= words.hashes[i : i + n] == word
    return np.flatnonzero(fits)


_SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder()
    phrases = [(hash_words(phrase.split()), label) for phrase, label in PHRASES]
    for batch in text_slices(batches):
        words = find_words(*text_bytes(batch.column("text")), separators=SEPARATORS)
        begin = np.cumsum(words.counts) - words.counts
        places, base = defaultdict(list), defaultdict(set)
        for phrase, label in phrases:
            for at in _phrase_places(words, phrase).tolist():
                row = int(words.rows[at])
                places[row].append(at - int(begin[row]))
                base[row].add(label)
        chains = {row: finder.covered(runs) for row, runs in _stretches(finder.codes(words.hashes), words).items()}
        rows = range(batch.num_rows)
        noticed = [{label for label, (share, *_) in chains.get(row, {}).items() if share >= MIN_COVERED} for row in rows]
        spans = [
            [
                {"label": label, "start": int(a - begin[row]), "end": int(b - begin[row]), "share": share}
                for label, (share, a, b) in sorted(chains.get(row, {}).items())
                if label in noticed[row]
            ]
            for row in rows
        ]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_base": pa.array([len(places.get(row, ())) for row in rows], pa.int64()),
                "first_word": pa.array([min(places[row]) if row in places else None for row in rows], pa.int64()),
                "last_word": pa.array([max(places[row]) if row in places else None for row in rows], pa.int64()),
                "base_labels": pa.array([",".join(sorted(base.get(row, ()))) for row in rows], pa.string()),
                "labels": pa.array([",".join(sorted(noticed[row] | base.get(row, set()))) for row in rows], pa.string()),
                "score": pa.array([max((c[0] for c in chains.get(row, {}).values()), default=0.0) for row in rows], pa.float64()),
                "spans": pa.array(spans, _SPANS),
            }
        )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs(doc_id, text)``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where fixed phrases stand;
    ``labels`` adds the notices of which at least three quarters are covered, and ``score`` is the
    largest covered share of any notice. ``spans`` tells for each of these notices from which word, counted
    from 0, up to which word (exclusive) its covered part runs. Null and empty texts have no words, no labels and score 0.
    Other columns are ignored; repeated rows get equal results.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<label: string, start: long, end: long, share: double>>",
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of every row of the ``documents`` table."""
    return scan_licences(read_documents(spark, base_dir))
