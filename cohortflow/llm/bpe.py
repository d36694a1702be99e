"""Byte-pair encoding and decoding of documents with forced boundaries.

A merge joins two neighbouring symbols into a vocabulary token. Two neighbouring bytes that stand
beside each other in no token can therefore never end up in one token: between them lies a certain
cut. Words are split at their certain cuts, the fragments are encoded independently, and their ids
are concatenated. Words repeat, so each task keeps the ids of those it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cohortflow.llm.text import read_documents, text_slices

#: Bytes of the words that a task keeps with their ids.
REMEMBERED = 200_000_000
_STRETCH = 500_000


def _byte_characters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


_BYTE_CHARACTERS = dict(enumerate(_byte_characters()))


class ForcedBoundaryEncoder:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON definition.

    The definition must be a byte-level BPE model that splits text by a pattern and drops white
    space, so no token holds a space or a line end. Its normalizer, pattern and special tokens apply.
    """

    def __init__(self, definition: str) -> None:
        self._rules = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        model = settings["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._inner = BPE(model["vocab"], merges)
        self._pattern = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        names = model["vocab"] | self._special
        self._names = np.empty(max(names.values()) + 1, dtype=object)
        for name, number in names.items():
            self._names[number] = name
        bare = (t.removesuffix(model["end_of_word_suffix"] or "") for t in model["vocab"])
        self._joined = {a + b for t in bare for a, b in zip(t, t[1:])}
        self._chunks: dict[str, bytes] = {"": b""}
        self._words: dict[str, bytes] = {}
        self._held = 0

    def fragments(self, word: str) -> list[str]:
        """``word`` split between all neighbours that no token holds side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self._joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode_word(self, word: str) -> bytes:
        *inner, final = self.fragments(word.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
        ids = [t.id for fragment in inner for t in self._inner.tokenize(fragment)]
        ids.extend(t.id for t in self._rules.model.tokenize(final))
        return np.array(ids, dtype="<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text that hold no space.

        They are normalised as one text to save calls. The normalizer turns other white space into
        spaces too, which would shift the parts, so chunks that hold any are normalised one by one.
        """
        normalise = self._rules.normalizer.normalize_str
        solid = [chunk for chunk in chunks if chunk.split() == [chunk]]
        normal = dict(zip(solid, normalise(" ".join(solid)).split(), strict=True))
        words = self._words
        for chunk in chunks:
            found = self._pattern.findall(normal[chunk] if chunk in normal else normalise(chunk))
            for word in found:
                if word not in words:
                    words[word] = self._encode_word(word)
            self._chunks[chunk] = ids = b"".join([words[word] for word in found])
            # A word is often a chunk of its own, hence twice; 200 bytes are what Python needs besides.
            self._held += 2 * (sys.getsizeof(chunk) + len(ids) + 200)

    def _encode_plain(self, text: str) -> bytes:
        """Ids of text without special tokens."""
        if self._held > REMEMBERED:
            self._chunks, self._held = {"": b""}, 0
            self._words.clear()
        chunks = text.replace("\n", " ").split(" ")
        if unknown := set(chunks).difference(self._chunks):
            self._learn(list(unknown))
        return b"".join(map(self._chunks.__getitem__, chunks))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as little-endian 32-bit integers."""
        parts = self._special_pattern.split(text)
        ids = []
        for part in parts:
            if part in self._special:
                ids.append(np.array([self._special[part]], dtype="<u4").tobytes())
            else:
                ids.extend(map(self._encode_plain, _stretches(part)))
        return np.frombuffer(b"".join(ids), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, special ones too, joined by spaces."""
        return " ".join(self._names[ids].tolist())


def _stretches(text: str) -> Iterator[str]:
    """``text`` cut at spaces, which no token holds, so that a huge text needs little memory."""
    begin = 0
    while len(text) - begin > _STRETCH and (cut := text.find(" ", begin + _STRETCH)) > 0:
        yield text[begin:cut]
        begin = cut
    if begin < len(text):
        yield text[begin:]


def _over_texts(definition: str, columns: Callable[[ForcedBoundaryEncoder, str], tuple], schema: pa.Schema) -> Callable:
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryEncoder(definition)
        for batch in text_slices(batches):
            rows = [columns(encoder, text.as_py() or "") for text in batch.column("text")]
            arrays = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
            yield pa.record_batch([batch.column("doc_id"), *arrays], names=["doc_id", *schema.names])

    return apply


def read_definition(path: str | None = None) -> str:
    """A tokenizer definition; by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs(doc_id, text)``; null and empty texts have no ids.

    Ids are those that the ``tokenizers`` library gives without adding special tokens. Other columns
    are ignored; repeated rows get equal ids.
    """
    schema = pa.schema([("ids", pa.list_(pa.int32()))])
    encode = _over_texts(definition, lambda encoder, text: (encoder.encode(text).view("<i4"),), schema)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, "doc_id long, ids array<int>")


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs(doc_id, text)``: its ids and the text that they stand for."""
    schema = pa.schema([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def there_and_back(encoder: ForcedBoundaryEncoder, text: str) -> tuple[np.ndarray, str]:
        ids = encoder.encode(text)
        return ids.view("<i4"), encoder.decode(ids)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _over_texts(definition, there_and_back, schema), "doc_id long, ids array<int>, decoded string"
    )


def _round_trip(encoder: ForcedBoundaryEncoder, text: str) -> tuple[int, str, str]:
    ids = encoder.encode(text)
    decoded = encoder.decode(ids)
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the ids and of the text decoded from them."""
    schema = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _over_texts(definition, _round_trip, schema), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of every row of the ``documents`` table."""
    return token_digests(read_documents(spark, base_dir), read_definition())
