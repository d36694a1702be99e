"""Ranked search against a plain computation of every score. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from cohortflow.llm import lexical_search as ls

from tests.llm.samples import ODD_TEXTS, corpus, edited, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, score string"


def terms(text):
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


def best(texts, items, top=20):
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts, 1)}
    n, length = sum(bool(d) for d in docs.values()), sum(sum(d.values()) for d in docs.values())
    holding = Counter(t for d in docs.values() for t in d)
    found = set()
    for item, text in items:
        scores = []
        for doc, counts in docs.items():
            m = 75 + 25 * sum(counts.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text)
                if counts[t]
            )
            if score:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("leaf, block, tree", [(ls.LEAF_DOCUMENTS, ls.BLOCK_BYTES, ls.TREE_DOCUMENTS), (1, 300, 90), (3, 1000, 40)])
def test_search_equals_brute_force(spark, monkeypatch, leaf, block, tree):
    rng = random.Random(leaf)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(300)] + ODD_TEXTS
    texts += [texts[7]] * 50 + [edited(rng, texts[9], 2) for _ in range(40)]
    items = [(i, edited(rng, texts[i * 11], 3)) for i in range(20)] + [(20, "the the of"), (None, texts[3]), (21, ""), (22, None), (23, "?!"), (24, "É")]
    monkeypatch.setattr(ls, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(ls, "BLOCK_BYTES", block)
    monkeypatch.setattr(ls, "TREE_DOCUMENTS", tree)
    table = spark.createDataFrame([(i, t, "?") for i, t in items + items[:2]], ITEMS)
    rows = [tuple(r) for r in ls.ranked_search(corpus(spark, texts), table).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == best(texts, items)


def test_search_of_empty_tables(spark):
    docs, items = corpus(spark, ["a b", None]), spark.createDataFrame([(1, "a", "?")], ITEMS)
    assert ls.ranked_search(docs, items.limit(0)).count() == 0
    assert ls.ranked_search(docs.limit(0), items).count() == 0
    assert ls.ranked_search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_trees_skip_subtrees_without_a_chance():
    rng = random.Random(5)
    texts = [prose(rng, 40) for _ in range(2000)]
    queries = ls.read_queries([1], [texts[100]])
    batch = ls.pa.record_batch({"doc_id": list(range(2000)), "text": texts})
    (tree,) = ls._trees([batch], queries.hashes, 2000, 80000, ls.np.full(len(queries.hashes), 50))
    scored = []
    tree.ids = type("Ids", (), {"__getitem__": lambda _, part: scored.append(part) or ls.np.arange(2000)[part]})()
    tree.best(queries.queries[0][1], ls.np.full(len(queries.queries[0][1]), 1000), 1)
    assert len(scored) < len(tree._nodes) / 2
