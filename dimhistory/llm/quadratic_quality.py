"""Document quality by a regularised quadratic discriminant over text statistics.

Each quality class is a Gaussian over logarithms of simple statistics.  Its covariance is shrunk
towards the diagonal of the covariance that both classes share, which keeps it invertible.  A score is
the difference of the two log densities, from Mahalanobis distances through Cholesky factors that
are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.samples import held_out
from dimhistory.llm.storage import stored
from dimhistory.llm.text_arrays import TextBlock, blocks
from dimhistory.llm.text_statistics import SYMBOLS, duplicate_lines, lines, repeated_words, word_characters

SHRINKAGE = 0.1
CODES = np.arange(256)
DIGITS = (CODES >= 48) & (CODES <= 57)
UPPER = (CODES >= 65) & (CODES <= 90)
STOPS = np.isin(CODES, list(b".!?"))
MARKS = np.isin(CODES, list(b",;:'\"()-"))
EXCLAMATIONS = CODES == 33
STATISTICS = 12


def statistics(block: TextBlock) -> np.ndarray:
    """One row per text: logarithms of its length, and of shares of its words, bytes and lines."""
    hashes, n_words = block.word_hashes(), block.n_words()
    chars, words = np.maximum(1, np.diff(block.offsets)), np.maximum(1, n_words)
    starts, _, text = lines(block)
    n_lines = np.bincount(text, minlength=block.n)
    kinds = np.bincount(block.word_doc[np.unique(hashes + block.word_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]], minlength=block.n)
    share = lambda count, of: np.log(0.002 + count / of)
    marked = lambda table: block.per_text(table[block.data])
    return np.stack([
        np.log1p(n_words),
        np.log1p(word_characters(block) / words),
        np.log1p(n_words / np.maximum(1, n_lines)),
        share(marked(SYMBOLS), chars),
        share(marked(DIGITS), chars),
        share(marked(UPPER), chars),
        share(marked(STOPS), words),
        share(marked(EXCLAMATIONS), words),
        share(marked(MARKS), words),
        share(duplicate_lines(block), np.maximum(1, n_lines)),
        share(repeated_words(block, hashes), words),
        np.log1p(kinds) / np.log(2.0 + n_words),
    ], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in blocks(batch.column("text")):
            flat = pa.array(statistics(block).ravel(), pa.float64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, block.n).cast(pa.int64()),
                "x": pa.ListArray.from_arrays(np.arange(0, block.n * STATISTICS + 1, STATISTICS, dtype=np.int32), flat),
            })


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of rows, sums and sums of products of each class, one row per class and task."""
    total = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
    for batch in batches:
        x, label = _rows(batch.column("x")), batch.column("label").to_numpy()
        for c in (0, 1):
            own = x[label == c]
            total[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_pydict({"label": pa.array([0, 1], pa.int32()), "moments": pa.array(list(total), pa.list_(pa.float64()))})


class Discriminant(NamedTuple):
    """Mean, inverse Cholesky factor and log density constant (prior included) of classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1; even odds where a class was never seen."""
        if not self.means:
            return np.full(len(x), 0.5)
        log = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def discriminant(moments: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The fitted classes from their summed moments (one row per class: count, sums, products)."""
    counts = moments[:, 0]
    if counts.min() < 2:
        return Discriminant([], [], [])
    means = moments[:, 1 : 1 + STATISTICS] / counts[:, None]
    scatter = [m[1 + STATISTICS :].reshape(STATISTICS, -1) / n - np.outer(mean, mean) for m, n, mean in zip(moments, counts, means)]
    shared = np.diag(np.diag(sum(n * s for n, s in zip(counts, scatter)) / counts.sum()) + 1e-4)
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * shared) for s in scatter]
    constants = [float(np.log(n / counts.sum()) - np.log(np.diag(f)).sum()) for n, f in zip(counts, factors)]
    return Discriminant(list(means), [np.linalg.inv(f) for f in factors], constants)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``documents`` (doc_id, text).

    Every labelled document that is not held out counts for the fit.  NULL texts count as empty, which
    has a score too.  Of repeated labels of a document the largest counts; NULL labels are left out.
    """
    measured = stored(documents.select("doc_id", "text").mapInArrow(_measure, "doc_id long, x array<double>"), "text-statistics")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")).where(~held_out())
    sums = measured.join(known, "doc_id").select("x", "label").mapInArrow(_moments, "label int, moments array<double>")
    parts = sums.select("label", F.posexplode("moments").alias("at", "value")).groupBy("label", "at").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
    for row in parts:
        moments[row["label"], row["at"]] = row["value"]
    model = discriminant(moments)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(_rows(batch.column("x"))), pa.float64())})

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
