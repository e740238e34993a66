"""Audit of how document filters interact: what each one removes, in every order of applying them.

The filters (a document fails where the condition holds):

======  ==========================================================
filter  condition
======  ==========================================================
A       under 100 words
B       under 80 % of the words are distinct
C       over 10 % of the characters are capitals A-Z
D       holds a symbol out of ``#$%&*|``
E       the text is identical to that of a smaller doc_id
======  ==========================================================

A to D come from one pass over the bytes of a text by a finite-state transducer, given as two tables.
E needs no join: copies share their results for A to D, so they are counted together, and all of a
group but the row with the smallest doc_id fail.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10

#: Bytes of text that go through the transducer together; a longer text goes alone.
BLOCK_BYTES = 1 << 20

# Kinds of bytes.  Bytes above 0x7F belong to characters of several bytes, and only their first counts as one.
SPACE, PLAIN, CAPITAL, SYMBOL, LATER_BYTE = range(5)
KIND = np.full(256, PLAIN, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
KIND[ord("A") : ord("Z") + 1] = CAPITAL
KIND[list(b"#$%&*|")] = SYMBOL
KIND[0x80:0xC0] = LATER_BYTE

# States: between words (0) and in a word (1).  Only the kind of a byte decides the state after it, so the
# states of a whole block are known at once.
NEXT_STATE = np.array([0, 1, 1, 1, 1], np.uint8)

# What is written at a byte, by state and kind.
BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, IS_CHARACTER = 1, 2, 4, 8, 16
OUTPUT = np.array([
    [IS_CHARACTER, BEGINS | IS_CHARACTER, BEGINS | IS_CAPITAL | IS_CHARACTER, BEGINS | IS_SYMBOL | IS_CHARACTER, BEGINS],
    [ENDS | IS_CHARACTER, IS_CHARACTER, IS_CAPITAL | IS_CHARACTER, IS_SYMBOL | IS_CHARACTER, 0],
], np.uint8)


def measures(texts: list[bytes]) -> dict[str, list[int] | np.ndarray]:
    """Words, distinct words, capitals, symbols and characters of each UTF-8 text."""
    if not texts:
        return {name: [] for name in ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_characters")}
    joined = b"\n".join(texts) + b"\n"  # a line break after each text ends its last word
    kinds = KIND[np.frombuffer(joined, np.uint8)]
    states = np.concatenate([[0], NEXT_STATE[kinds[:-1]]])
    output = OUTPUT[states, kinds]
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], ends[:-1]])

    def count(mark: int) -> np.ndarray:
        return np.add.reduceat((output & mark) > 0, starts, dtype=np.int64)

    begins, closes = np.flatnonzero(output & BEGINS), np.flatnonzero(output & ENDS)
    words = [joined[i:j] for i, j in zip(begins.tolist(), closes.tolist())]
    of_text = np.searchsorted(begins, np.append(starts, len(joined))).tolist()
    return {
        "n_words": count(BEGINS),
        # a set compares words byte for byte where their hashes agree
        "n_distinct": [len(set(words[i:j])) for i, j in zip(of_text, of_text[1:])],
        "n_capitals": count(IS_CAPITAL),
        "n_symbols": count(IS_SYMBOL),
        "n_characters": count(IS_CHARACTER) - 1,
    }


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id, part, a digest of the text and its counts, for every row of ``documents`` (doc_id, part, text)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").cast(pa.binary())
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
                block = texts.slice(first, last - first).to_pylist()
                columns = {"doc_id": batch.column("doc_id").slice(first, last - first), "part": batch.column("part").slice(first, last - first)}
                columns["text_digest"] = pa.array([hashlib.sha256(t).digest() for t in block], pa.binary())
                yield pa.RecordBatch.from_pydict(columns | {name: pa.array(values, pa.int64()) for name, values in measures(block).items()})
                first = last

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "part", "text").mapInArrow(
        measured,
        "doc_id long, part string, text_digest binary, n_words long, n_distinct long, n_capitals long, n_symbols long, n_characters long",
    )


def failures(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, good, toxic and rows: how many documents fail which filters.

    ``failed`` has bit i set where a document fails the i-th filter.  Rows are first counted per text and
    doc_id, then per text, so a text with very many copies is a few rows when its smallest doc_id is sought.
    """
    failed = (
        F.when(F.col("n_words") < FEWEST_WORDS, 1).otherwise(0)
        + F.when(100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"), 2).otherwise(0)
        + F.when(100 * F.col("n_capitals") > MOST_CAPITALS * F.col("n_characters"), 4).otherwise(0)
        + F.when(F.col("n_symbols") > 0, 8).otherwise(0)
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = measured.select("doc_id", "part", "text_digest", failed.alias("failed")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["text_digest", "part", "failed", "good", "toxic"]
    per_id = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("rows"))
    # min skips a NULL id: it is smaller than none, and none is smaller than it
    per_kind = per_id.groupBy(*kind).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("without_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"),
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("text_digest"))
    first_rows = F.when(F.col("first.doc_id") == smallest, F.col("first.rows")).otherwise(0) + F.col("without_id")
    split = per_kind.withColumn("unique", first_rows).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed").alias("failed"), F.col("unique").alias("rows")),
            F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - F.col("unique")).alias("rows")),
        )),
    )
    return split.groupBy("part", "failed", "good", "toxic").agg(F.sum("rows").alias("rows"))


def _effects() -> list[tuple]:
    """What each step of each order does to a document, by the filters it fails."""
    rows = []
    for failed in range(1 << len(FILTERS)):
        n_failed = failed.bit_count()
        for order in permutations(range(len(FILTERS))):
            earlier = False
            for step, i in enumerate(order, 1):
                fails = bool(failed >> i & 1)
                rows.append((
                    failed, "".join(FILTERS[k] for k in order), step, int(not (earlier or fails)), int(fails and not earlier),
                    int(fails and earlier), int(failed == 1 << i), 120 // n_failed if fails else 0,
                ))
                earlier = earlier or fails
    return rows


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: how many documents are kept, removed, and lost.

    ``documents`` have doc_id, part and text; ``labels`` have doc_id, quality and toxic.  NULL and empty
    texts are empty texts, a NULL part is ''.  Every part has a row for each of the 120 orders and 5 steps, zeros
    included; an empty table has no parts.  Documents without a label, or with NULL marks, are neither good nor
    toxic; of several labels of one doc_id any 1 counts.  Rows that repeat a doc_id each count, and none of them has
    the smaller one.

    ``shapley`` adds up what the step's filter removes over all orders.  A document that fails n filters
    is removed by each of them in 120 / n orders.
    """
    effects = documents.sparkSession.createDataFrame(
        _effects(), "failed int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int"
    )
    counted = failures(text_measures(documents.withColumn("part", F.coalesce(F.col("part").cast("string"), F.lit("")))), labels)
    total = lambda effect, extra=F.lit(1): F.sum(F.col(effect) * F.col("rows") * extra)
    return counted.join(effects, "failed").groupBy("part", "filter_order", "step").agg(
        *[total(name).alias(name) for name in ("kept", "removed", "redundant", "unique_fails")],
        total("removed", F.col("good")).alias("good_lost"),
        total("removed", F.col("toxic")).alias("toxic_lost"),
        total("shapley").alias("shapley"),
    )
