"""Source mixing and the corpus pipeline."""

import random
import tempfile

import corpus_pipeline
from tokenizers import Tokenizer

from cohortflow.llm.bpe import read_definition
from cohortflow.llm.mixture import sample_mixture

from tests.llm.samples import ODD_TEXTS, SCHEMA, corpus, mixed_texts, prose


def reshared(sizes, weights, share, most):
    """Targets by sharing out the excess over and over until no source is above its limit."""
    target, full, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while True:
        open_sources = [s for s in sizes if s not in full]
        total = sum(weights[s] for s in open_sources)
        for s in open_sources:
            target[s] = left * weights[s] / total
        over = [s for s in open_sources if target[s] > most * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            full.add(s)


def test_sources_reach_their_targets(spark):
    rng = random.Random(14)
    counts = {"a": 400, "b": 90, "c": 30, "d": 200, None: 60}
    rows = [(s, prose(rng, rng.choice([1, 5, 20, 60]))) for s, n in counts.items() for _ in range(n)] + [("d", None), ("d", " ")]
    docs = spark.createDataFrame([(i, t, "en", s, 0, "?", "?") for i, (s, t) in enumerate(rows)], SCHEMA)
    mixed = {r.doc_id: r for r in sample_mixture(docs).collect()}
    again = {r.doc_id: r for r in sample_mixture(docs.repartition(5)).collect()}
    assert mixed == again and len(mixed) == len(rows)
    sizes = {s: sum(len((t or "").split()) for x, t in rows if x == s) for s in counts}
    targets = reshared(sizes, dict(zip(counts, [3, 1, 2, 3, 1])), 1.5, 2)
    for source in counts:
        own = [mixed[i] for i, (s, _) in enumerate(rows) if s == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(abs(r.target - targets[source]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 2 * 60
        assert all(r.taken <= 2 * r.size for r in own)


def test_mixture_without_words_or_rows(spark):
    docs = corpus(spark, [None, "", " "])
    assert {(r.target, r.taken) for r in sample_mixture(docs).collect()} == {(0.0, 0)}
    assert sample_mixture(docs.limit(0)).count() == 0


def test_pipeline_runs_from_documents_to_ids(spark):
    rng = random.Random(30)
    base = tempfile.mkdtemp(prefix="cohortflow-run-")
    texts = [t for t in mixed_texts() if t not in ODD_TEXTS] + [None, "", "one"] + [prose(rng, 100) for _ in range(60)]
    corpus(spark, texts).write.parquet(f"{base}/documents.parquet")
    encoded = corpus_pipeline.run(spark, base)
    assert encoded.columns == ["doc_id", "ids", "decoded"]
    rows = encoded.collect()
    assert {r.doc_id for r in rows} <= set(range(1, len(texts) + 1)) and len({r.doc_id for r in rows}) > 60
    assert all(r.ids for r in rows)
    library = Tokenizer.from_str(read_definition())
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in rows)


def test_every_stage_takes_an_empty_table(spark):
    docs = corpus(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_mixing_stage_takes_repeated_rows_and_rows_without_id_once_each(spark):
    docs = spark.createDataFrame(
        [(i, f"some words of {i}", "en", "a", 0, "?", "?") for i in [1, 1, 1, 2, None]] + [(3, None, "en", "a", 0, "?", "?")], SCHEMA
    )
    mixed = dict(corpus_pipeline.STAGES)["source mixing"](spark, docs, "")
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(counts) <= {1, 2, None} and all(n <= 2 for i, n in counts.items() if i != 1)
    assert counts[1] in (3, 6)
