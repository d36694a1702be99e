"""Shards: even sizes, gapless slots and copies kept together. All texts are made up."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from cohortflow.llm.sharding import shard_documents

from tests.llm.samples import ODD_TEXTS, SCHEMA, corpus, prose


def sharded(docs, **settings):
    return [r.asDict() for r in shard_documents(docs, **settings).collect()]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even_and_gapless(spark, shards):
    rng = random.Random(shards)
    texts = [prose(rng, rng.choice([3, 40, 200])) for _ in range(2500)] + ODD_TEXTS
    texts += ["one page that everybody copied " * 5] * 1300 + [texts[4]] * 3
    rows = sharded(corpus(spark, texts), shards=shards)
    assert sorted(r["doc_id"] for r in rows) == list(range(1, len(texts) + 1))
    slots, size, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"] - 1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
        homes[text].add(r["shard"])
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.03 * sum(size.values()) / shards
    assert len(homes[texts[4].encode()]) == 1
    again = sharded(corpus(spark, texts).repartition(3), shards=shards)
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_shards_of_odd_tables(spark):
    docs = corpus(spark, ["a", None])
    assert sharded(docs.limit(0)) == []
    assert {r["size"] for r in sharded(docs, shards=2)} == {17, 16}
    twice = spark.createDataFrame([(None, "a", *[None] * 5), (7, "a", *[None] * 5), (7, "a", *[None] * 5)], SCHEMA)
    rows = sharded(twice, shards=2)
    assert sorted((r["doc_id"] or 0) for r in rows) == [0, 7, 7]
    assert len({(r["shard"], r["slot"]) for r in rows}) == 3


def test_one_text_larger_than_a_shard(spark):
    texts = ["x" * 100_000] + ["y" * 100 + str(i) for i in range(900)]
    size = Counter()
    for r in sharded(corpus(spark, texts), shards=4):
        size[r["shard"]] += r["size"]
    assert sorted(size.values())[-1] == 100_016
    assert max(sorted(size.values())[:3]) - min(size.values()) < 300
