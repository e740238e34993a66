"""Byte-level BPE encoding of texts by forced boundaries, and decoding.

No token can span two neighbouring bytes that stand together inside no token of the vocabulary.
Between such bytes a word is cut; the fragments are encoded by themselves and their ids joined,
which gives the ids of the whole word.  Runs of a text between white space repeat, so most are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.byte_pairs import CHUNK, WORD, vocabulary
from dimhistory.llm.text_arrays import slices

#: Bytes of text encoded before their results leave the worker.
SLICE_BYTES = 1 << 20
#: Runs of text whose ids a worker remembers.
CACHED_CHUNKS = 300_000


class Encoder:
    """Encodes texts by the runs of characters between their white space, remembering the ids of each run."""

    def __init__(self, path: str):
        self.vocab = vocabulary(path)
        if any(a >= b for a, b in zip(self.vocab.made, self.vocab.made[1:])):
            raise ValueError(f"{path}: ids are not in the order of the merges that make them")
        ordinary = {data: i for i, data in self.vocab.token_bytes.items() if i not in self.vocab.added.values()}
        self.fragment_ids = tiktoken.Encoding("fragments", pat_str=WORD.pattern, mergeable_ranks=ordinary, special_tokens={})._encode_single_piece
        #: Whether two bytes (first * 256 + second) stand together inside any token.
        self.joined = np.zeros(1 << 16, bool)
        self.joined[[a << 8 | b for token in ordinary for a, b in zip(token, token[1:])]] = True
        self.chunks: dict[str, tuple[int, ...]] = {}

    def cut(self, words: list[bytes]) -> tuple[list[bytes], list[int]]:
        """The fragments of all words between their forced boundaries, and how many precede each word's end."""
        joined = b"".join(words)
        data, ends = np.frombuffer(joined, np.uint8).astype(np.int32), np.cumsum(list(map(len, words)))
        cuts = np.ones(len(data) + 1, bool)
        cuts[1:-1] = ~self.joined[data[:-1] << 8 | data[1:]]
        cuts[ends] = True
        places = np.flatnonzero(cuts)
        bounds = places.tolist()
        return [joined[i:j] for i, j in zip(bounds, bounds[1:])], np.searchsorted(places, ends).tolist()

    def learn(self, chunks: set[str]) -> None:
        """Encode the chunks not met before, all together."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        new = [c for c in chunks if c not in self.chunks]
        words = [WORD.findall(c) for c in new]
        if new:
            fragments, ends = self.cut([w.encode() for found in words for w in found])
            ids, word, first = list(map(self.fragment_ids, fragments)), 0, 0
            for chunk, found in zip(new, words):
                word += len(found)
                last = ends[word - 1]
                self.chunks[chunk] = tuple(ids[first]) if last == first + 1 else tuple(chain.from_iterable(ids[first:last]))
                first = last

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        parts = [[CHUNK.findall(part) if k % 2 == 0 else part for k, part in enumerate(self.vocab.parts(text))] for text in texts]
        self.learn({chunk for text in parts for part in text[::2] for chunk in part})
        known, added = self.chunks.__getitem__, self.vocab.added
        return [
            [i for k, part in enumerate(text) for i in (chain.from_iterable(map(known, part)) if k % 2 == 0 else (added[part],))]
            if len(text) > 1 else list(chain.from_iterable(map(known, text[0])))
            for text in parts
        ]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids (array<int>) of a text; NULL and empty texts have none.

    ``tokenizer_path`` names the vocabulary's JSON file, readable on every executor.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        own = encoder(tokenizer_path)
        return pd.Series(own.encode([t or "" for t in texts]), dtype=object)

    # nondeterministic to the optimiser, so that several uses of the ids do not encode again
    return ids.asNondeterministic()(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of an array of token ids; bytes that are no UTF-8 become U+FFFD, NULL an empty text."""

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        token = vocabulary(tokenizer_path).token_bytes.__getitem__
        return pd.Series([b"".join(map(token, a.tolist())).decode("utf-8", "replace") if a is not None else "" for a in arrays], dtype=object)

    return text(ids)


def with_ids(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``documents`` (with a column text) with the token ids of each text as the column ``ids``.

    An existing column ``ids`` is replaced; NULL and empty texts have no ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in batches:
            for first, last in slices(batch.column("ids").to_numpy(), SLICE_BYTES):
                rows = batch.slice(first, last - first)
                ids = own.encode([text or "" for text in rows.column("text").to_pylist()])
                yield rows.set_column(rows.schema.get_field_index("ids"), "ids", pa.array(ids, pa.list_(pa.int32())))

    sized = documents.withColumn("ids", F.coalesce(F.octet_length("text"), F.lit(0)))
    return sized.mapInArrow(encoded, documents.withColumn("ids", F.array().cast("array<int>")).schema)


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids (decimal, comma-joined) and of the text decoded from them.

    Every row of ``documents`` (doc_id, text) counts, also repeated ones; NULL texts are empty.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        token, digest = own.vocab.token_bytes.__getitem__, lambda data: hashlib.sha256(data).hexdigest()
        decimal = [str(i) for i in range(len(own.vocab.token_bytes))].__getitem__
        for batch in batches:
            for first, last in slices(batch.column("size").to_numpy(), SLICE_BYTES):
                rows = batch.slice(first, last - first)
                ids = own.encode([text or "" for text in rows.column("text").to_pylist()])
                decoded = (b"".join(map(token, i)).decode("utf-8", "replace").encode() for i in ids)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids_sha256": [digest(",".join(map(decimal, i)).encode()) for i in ids], "decoded_sha256": list(map(digest, decoded)),
                })

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
