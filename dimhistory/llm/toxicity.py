"""Toxicity of documents by FTRL-proximal logistic regression over hashed word n-grams.

Features are the words of a text, its pairs of neighbouring words and its skip-grams (pairs with
one word between), each counted once.  The learner keeps a rate per feature and an L1 penalty that
leaves most weights at exactly zero; the few others are sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.samples import held_out, labelled_sample
from dimhistory.llm.text_arrays import BASE, IS_SPACE, TextBlock, blocks, mix

BITS = 22
TRAINING_ROWS = 10_000
EPOCHS = 6
#: A toxic document moves the weights as far as this many others; they are the rarer kind.
TOXIC_WEIGHT = 3.0
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 0.1
THRESHOLD = 0.7

#: Words end at white space and at ASCII marks and digits.
BREAKS = IS_SPACE | ((np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]))


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) of each word, pair and skip-gram."""
    words, text = block.word_hashes(lower=True), block.word_doc
    found, where = [words], [text]
    for apart in (1, 2):
        same = text[apart:] == text[:-apart]
        found.append(mix(words[:-apart] * BASE + words[apart:] + np.uint64(apart))[same])
        where.append(text[apart:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(where)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in blocks(batch.column("text"), breaks=BREAKS):
            grams, text = _grams(block)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(block.n + 1))
            own = [np.unique(grams[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label").slice(first, block.n), "ids": pa.array(own, pa.list_(pa.int32()))})


class Weights(NamedTuple):
    """The features with a weight, ascending, their weights, and the constant term."""

    ids: np.ndarray
    values: np.ndarray
    bias: float


def ftrl(ids: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> Weights:
    """Learn from one document at a time, in a fixed shuffled order.

    The last feature is the constant term, which has no L1 penalty.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = lambda at: np.where(at == 1 << BITS, 0.0, L1)

    def weights(at: np.ndarray) -> np.ndarray:
        own, l1 = z[at], penalty(at)
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(ids)):
            at = np.append(ids[k], 1 << BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            error *= TOXIC_WEIGHT if labels[k] else 1.0
            grown = n[at] + error**2
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    final = weights(np.arange(len(z)))
    kept = np.flatnonzero(final[:-1])
    return Weights(kept.astype(np.int32), final[kept], float(final[-1]))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Weights:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents that are not held out."""
    sample = labelled_sample(documents, labels.where(~held_out()), "toxic", max_rows).mapInArrow(_features, "label int, ids array<int>").toArrow()
    if not sample.num_rows:
        return Weights(np.zeros(0, np.int32), np.zeros(0), 0.0)
    ids = sample["ids"].combine_chunks()
    return ftrl(np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]), sample["label"].to_numpy())


def score_toxicity(documents: DataFrame, model: Weights) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``documents`` (doc_id, text).

    NULL and empty texts have no features; the constant term alone gives their score.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, bias = sent.value
        weights = np.zeros(1 << BITS, np.float32)
        weights[ids] = values
        for batch in batches:
            for first, block in blocks(batch.column("text"), breaks=BREAKS):
                grams, text = _grams(block)
                hits = np.flatnonzero(weights[grams])
                once = np.unique(text[hits].astype(np.int64) << BITS | grams[hits])
                odds = bias + np.bincount(once >> BITS, weights=weights[once & ((1 << BITS) - 1)], minlength=block.n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, block.n).cast(pa.int64()),
                    "score": pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64()),
                })

    scored = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
