"""Counts and digests over a stored documents table, against plain Python. All texts are made up."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from cohortflow.llm.bpe import encoded_documents
from cohortflow.llm.line_dedup import deduplicated_lines
from cohortflow.llm.secret_scan import document_secrets

from tests.conftest import scratch
from tests.llm.samples import corpus, mixed_texts, prose

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def _texts():
    """Prose, repeated lines and invented credentials, some behind characters of several bytes."""
    rng = random.Random(8)
    keys = ["AKIA" + "Q7" * 9, "AKIA" + "Z" * 5, "0a1b" * 8, "0A1B" * 8, "é Password = 'abc123'", "token:x1", 'API_KEY": "aa==bb//"', "ſecret=abcdefgh"]
    shared = [prose(rng, 6) for _ in range(5)] + ["short", "", " \t"]
    lines = [[prose(rng, 4), rng.choice(shared), rng.choice(keys), f"  {rng.choice(shared).upper()} ", rng.choice(shared)] for _ in range(40)]
    return mixed_texts() + ["\n".join(part) for part in lines] + [" ".join(keys), "tab\there\r\nand\x0bthere"]


@pytest.fixture(scope="module")
def table(spark):
    folder, texts = scratch(), _texts()
    corpus(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return folder, {1 + i: text or "" for i, text in enumerate(texts)}


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_secret_counts_and_digest(spark, table):
    folder, texts = table
    rows = document_secrets(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        found = {
            "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
        ordered = sorted((start, i, f"{kind}:{start}:{end}") for i, (kind, spans) in enumerate(found.items()) for start, end in spans)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(len(spans) for spans in found.values())
        assert r["base_sha256"] == _sha(",".join(name for _, _, name in ordered))


def test_line_counts_and_digest(spark, table):
    folder, texts = table
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    first = {}
    for doc_id in sorted(texts):
        for line in texts[doc_id].split("\n"):
            first.setdefault(key(line), doc_id)
    rows = deduplicated_lines(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        lines = texts[r["doc_id"]].split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))


def test_token_counts_and_digests(spark, table):
    folder, texts = table
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    rows = encoded_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), _sha(packed))
        assert r["decoded_sha256"] == _sha(library.decode(ids, skip_special_tokens=False))
