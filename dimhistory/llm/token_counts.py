"""Token counts of texts under a byte-level BPE vocabulary, without making the token ids.

A word starts as one symbol per byte and every merge removes one, so its count is the number of
bytes less the number of merges.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.byte_pairs import CHUNK, WORD, Remembered, vocabulary


@lru_cache(maxsize=4)
def _counter(path: str):
    vocab = vocabulary(path)

    def word_count(word: str) -> int:
        data = word.encode()
        return len(data) - vocab.merge(data)[1]

    words = Remembered(word_count)
    chunks = Remembered(lambda chunk: sum(map(words.__getitem__, WORD.findall(chunk))))

    def count(text: str) -> int:
        parts = vocab.parts(text)
        return len(parts) // 2 + sum(sum(map(chunks.__getitem__, CHUNK.findall(part))) for part in parts[::2])

    return count


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text; NULL and empty texts have none.

    ``tokenizer_path`` names the vocabulary's JSON file, readable on every executor.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        of = _counter(tokenizer_path)
        return pd.Series([of(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``documents``, repeated rows included."""
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.coalesce(F.col("n_tokens") > limit, F.lit(False)))
