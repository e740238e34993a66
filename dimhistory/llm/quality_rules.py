"""Rules that decide whether a document stays in a training corpus.

Fixed limits on length and repetition reject a document first.  The others are judged by logistic
regression over hashed words and character trigrams, trained on labelled documents and calibrated
on a part of them that the training did not see.  Weights are fixed-size arrays, sent to the
executors, and texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimhistory.llm.samples import labelled_sample
from dimhistory.llm.text_arrays import TextBlock, blocks
from dimhistory.llm.text_statistics import SYMBOLS, duplicate_lines, repeated_words, word_characters

BITS = 16
FEATURES = 2 << BITS  # trigrams, then words
TRAINING_ROWS = 8_000
EPOCHS = 30
BATCH = 64
RATE = 0.5
PENALTY = 1e-6
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5


class Model(NamedTuple):
    """Weights per feature, and the line that turns their sum into calibrated log odds."""

    weights: np.ndarray
    slope: float
    intercept: float


def _trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Feature of the character trigram that begins at each byte, and whether it lies within one text."""
    data = block.data.astype(np.uint32)
    out = np.zeros(len(data), np.uint32)
    out[:-2] = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    valid = np.ones(len(data), bool)
    for back in (1, 2):
        ends = block.offsets[1:] - back
        valid[ends[ends >= block.offsets[:-1]]] = False
    return out, valid


def _words(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.uint32) + np.uint32(1 << BITS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each labelled text with their shares among its trigrams and words."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, block in blocks(batch.column("text")):
            (grams, valid), words = _trigrams(block), _words(block.word_hashes(lower=True))
            ids, shares = [], []
            for k in range(block.n):
                a, b = block.offsets[k : k + 2]
                own, at = [grams[a:b][valid[a:b]], words[block.word_offsets[k] : block.word_offsets[k + 1]]], []
                for part in own:
                    found, counts = np.unique(part, return_counts=True)
                    at.append((found.astype(np.int32), (counts / max(1, len(part))).astype(np.float32)))
                ids.append(np.concatenate([f for f, _ in at]))
                shares.append(np.concatenate([c for _, c in at]))
            yield pa.RecordBatch.from_pydict({"label": pa.array(labels[first : first + block.n], pa.int32()), "ids": pa.array(ids, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrated(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of log odds on the sums, by Newton steps with smoothed labels."""
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x, line = np.stack([sums, np.ones(len(sums))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(x @ line)
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents.

    Without labelled documents every text gets even odds, and so passes.
    """
    sample = labelled_sample(documents, labels, "quality", max_rows).mapInArrow(_features, "label int, ids array<int>, shares array<float>").toArrow()
    weights = np.zeros(FEATURES, np.float64)
    if not sample.num_rows:
        return Model(weights, 1.0, 0.0)
    sample = sample.combine_chunks()
    y = sample["label"].to_numpy().astype(np.float64)
    ids, shares = (sample[k].combine_chunks() for k in ("ids", "shares"))
    offsets, ids, shares = ids.offsets.to_numpy(), ids.values.to_numpy(), shares.values.to_numpy().astype(np.float64)
    rows = np.random.default_rng(0).permutation(len(y))
    check, rows = rows[: len(y) // 5], rows[len(y) // 5 :]
    squares, bias, bias_square = np.full(FEATURES, 1e-2), 0.0, 1e-2

    def entries(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[chosen + 1] - offsets[chosen]
        at = np.repeat(offsets[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return at, np.repeat(np.arange(len(chosen)), sizes)

    def sums(chosen: np.ndarray) -> np.ndarray:
        at, row = entries(chosen)
        return np.bincount(row, weights=weights[ids[at]] * shares[at], minlength=len(chosen)) + bias

    for _ in range(EPOCHS):
        np.random.default_rng(1).shuffle(rows)
        for first in range(0, len(rows), BATCH):
            chosen = rows[first : first + BATCH]
            at, row = entries(chosen)
            error = (_sigmoid(np.bincount(row, weights=weights[ids[at]] * shares[at], minlength=len(chosen)) + bias) - y[chosen]) / len(chosen)
            touched, inverse = np.unique(ids[at], return_inverse=True)
            slope = np.bincount(inverse, weights=shares[at] * error[row]) + PENALTY * weights[touched]
            squares[touched] += slope**2
            weights[touched] -= RATE * slope / np.sqrt(squares[touched])
            bias_square += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_square)
    slope, intercept = _calibrated(sums(check), y[check]) if len(check) else (1.0, 0.0)
    return Model(weights, slope, intercept + slope * bias)


def _verdicts(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
    """Measures and verdict of each row, in order."""
    weights, slope, intercept = model
    for first, block in blocks(batch.column("text")):
        hashes, n_words = block.word_hashes(), block.n_words()
        repeated = repeated_words(block, hashes)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        grams, valid = _trigrams(block)
        odds = block.per_text(np.where(valid, weights[grams], 0.0)) / np.maximum(1, block.per_text(valid))
        odds += np.bincount(block.word_doc, weights=weights[_words(block.word_hashes(lower=True))], minlength=block.n) / np.maximum(1, n_words)
        quality = _sigmoid(slope * odds + intercept)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").slice(first, block.n).cast(pa.int64()),
            "n_words": pa.array(n_words, pa.int64()),
            "word_chars": pa.array(word_characters(block), pa.int64()),
            "n_symbols": pa.array(block.per_text(SYMBOLS[block.data]), pa.int64()),
            "n_dup_lines": pa.array(duplicate_lines(block), pa.int64()),
            "n_repeat_words": pa.array(repeated, pa.int64()),
            "base_failed": pa.array(failed),
            "quality": pa.array(quality, pa.float64()),
            "kept": pa.array(~failed & (quality >= MIN_PROBABILITY)),
        })


def judge(documents: DataFrame, model: Model) -> DataFrame:
    """Measures and verdict of every row of ``documents`` (doc_id, text), repeated rows included.

    NULL and empty texts have no words and fail the limit on length.  Other columns are ignored.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verdicts(batch, sent.value)

    result = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality double, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(score, result)


def keep(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, with all their columns, each by its own text."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.concat_arrays([v.column("kept") for v in _verdicts(batch, sent.value)]))

    return documents.mapInArrow(passed, documents.schema)
