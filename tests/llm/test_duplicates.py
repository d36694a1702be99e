"""Exact and near duplicates, repeated lines and repeated passages against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import near_duplicates as nd
from cohortflow.llm.exact_duplicates import exact_duplicates, sha256
from cohortflow.llm.line_dedup import kept_text, line_bitmaps, without_repeated_lines
from cohortflow.llm.repeated_passages import repeated_passages

from tests.llm.samples import ODD_TEXTS, SCHEMA, corpus, mixed_texts, prose


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingle_set(t) for i, t in enumerate(texts, 1)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(1, i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [nd.BLOCK_CLASSES, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", block)
    texts = mixed_texts()
    rows = nd.near_duplicates(corpus(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_members_of_a_large_group_are_dealt_a_fixed_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", 10)
    rows = [(1, i, 50, i == 1) for i in range(1, 1001)]
    dealt = nd._in_blocks(spark.createDataFrame(rows, "centre long, doc_id long, n_shingles long, probe boolean")).collect()
    assert sum(r.doc_id != 1 for r in dealt) == 999 and sum(r.doc_id == 1 for r in dealt) == 101


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", *[None] * 5), (7, "a b c d e f", *[None] * 5), (7, "a b c d e f", *[None] * 5)], SCHEMA)
    rows = sorted(tuple(r) for r in nd.near_duplicates(docs).fillna(-1).collect())
    assert rows == [(-1, 2, -1, True), (7, 2, 7, True), (7, 2, 7, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1) == F.lit(b"\x00")])
def test_exact_duplicates_compare_texts_even_when_digests_clash(spark, digest):
    texts = mixed_texts()
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    rows = exact_duplicates(corpus(spark, texts), digest).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected


def test_exact_duplicates_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a", *[None] * 5), (None, "b", *[None] * 5), (3, "a", *[None] * 5), (3, "a", *[None] * 5)], SCHEMA)
    rows = sorted(((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in exact_duplicates(docs).collect()))
    assert rows == [(-1, -1, 1, True), (-1, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def remaining_lines(texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    holders = defaultdict(set)
    for i, t in enumerate(texts, 1):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    keep = lambda i, line: len(key(line).decode()) < 10 or min(holders[key(line)]) == i
    return {i: "\n".join(line for line in (t or "").split("\n") if keep(i, line)) for i, t in enumerate(texts, 1)}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = [prose(rng, rng.randint(1, 8)) for _ in range(60)] + ["", " ", "Subscribe to our letter", "  SUBSCRIBE to our letter\t"]
    # The last text's line stands in every document, so its rows fill several partitions.
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) + "\nall rights are ours" for _ in range(200)] + ODD_TEXTS
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = without_repeated_lines(corpus(spark, texts)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: r.text or "" for r in cut} == remaining_lines(texts)
    assert all(r.kept == "?" for r in cut)


def test_line_bitmaps_of_clean_or_empty_tables(spark):
    assert line_bitmaps(corpus(spark, ["a first line\nanother line", None])).count() == 0
    assert line_bitmaps(corpus(spark, ["x"]).limit(0)).count() == 0
    assert kept_text("", None) == ("", 1, 0)


def test_passages_found_wherever_they_stand(spark):
    rng = random.Random(21)
    passage = prose(rng, 55)
    inside = [f"{prose(rng, rng.randint(0, 90))} {passage} {prose(rng, rng.randint(0, 90))}".strip() for _ in range(12)]
    clean = [prose(rng, 150) for _ in range(20)]
    rows = repeated_passages(corpus(spark, clean[:10] + inside + clean[10:] + ODD_TEXTS[:4])).collect()
    assert {r.doc_id for r in rows} == set(range(11, 23))
    assert {r.first_doc_id for r in rows} == {11}
    by_id = {r.doc_id: r for r in rows}
    assert by_id[11].removed == []
    for i, text in enumerate(inside[1:], 12):
        begin = len(text[: text.index(passage)].split())
        (span,) = by_id[i].removed
        # A neighbouring word may be equal by chance.
        assert begin - 2 <= span.start <= begin and begin + 55 <= span.end <= begin + 57


def test_every_passage_of_the_least_length_is_found(spark):
    rng = random.Random(33)
    texts = []
    for _ in range(150):
        passage = prose(rng, 40)
        texts += [f"{prose(rng, 60)} {passage} {prose(rng, 60)}", f"{prose(rng, 45)} {passage} {prose(rng, 70)}"]
    first = {r.doc_id: r.first_doc_id for r in repeated_passages(corpus(spark, texts)).collect()}
    assert first == {i: i - (i + 1) % 2 for i in range(1, 301)}


def edited(rng, text, changes):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"changed{i}"
    return " ".join(words)


def test_most_passages_at_the_limit_of_similarity_are_found_whole(spark):
    rng = random.Random(8)
    texts, planted = [], {}
    for n_words, changes in [(60, 1), (100, 2)] * 100:
        passage = prose(rng, n_words)
        copy = edited(rng, passage, changes)
        a, b = shingle_set(passage), shingle_set(copy)
        texts += [f"{prose(rng, 40)} {passage} {prose(rng, 40)}", f"{prose(rng, 70)} {copy} {prose(rng, 30)}"]
        if 100 * len(a & b) >= 75 * len(a | b):
            planted[len(texts)] = n_words
    rows = {r.doc_id: r for r in repeated_passages(corpus(spark, texts)).collect()}
    found = [i for i in planted if i in rows and rows[i].first_doc_id == i - 1]
    assert len(planted) > 150 and len(found) >= 0.9 * len(planted)
    assert sum(rows[i].removed_words for i in found) >= 0.9 * sum(planted[i] for i in found)


def test_passages_with_small_edits_and_empty_table(spark):
    rng = random.Random(4)
    passage = prose(rng, 300)
    words = passage.split(" ")
    words[150] = "changed"
    docs = corpus(spark, [passage, " ".join(words), prose(rng, 200)])
    assert {r.doc_id for r in repeated_passages(docs).collect()} == {1, 2}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_every_copy_of_a_passage_in_a_document_is_listed(spark):
    rng = random.Random(17)
    notice = prose(rng, 60)
    later = " ".join(f"{prose(rng, 70)} {notice}" for _ in range(3))
    rows = {r.doc_id: r for r in repeated_passages(corpus(spark, [f"{prose(rng, 40)} {notice}", later])).collect()}
    assert rows[1].removed == []
    for begin in (70, 200, 330):
        assert any(begin - 2 <= s.start <= begin and begin + 60 <= s.end <= begin + 62 for s in rows[2].removed)


def test_digest_is_sha256(spark):
    row = corpus(spark, ["é"]).select(F.lower(F.hex(sha256(F.col("text")))).alias("d")).first()
    assert row.d == hashlib.sha256("é".encode()).hexdigest()
