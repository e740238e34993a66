"""Token ids of a corpus as flat binary files that a training job can map into memory.

Each partition of the documents, in ascending order of doc_id, becomes three little-endian files:
``.ids`` (all token ids, unsigned 16 or 32 bit), ``.offsets`` (64-bit start of each document within
the file, and the end) and ``.docs`` (64-bit doc_ids).  The number of ids before a partition, its base, is
the prefix sum of the sizes of the partitions before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
NO_DOC_ID = np.iinfo(np.int64).min
JOINED_WORDS = 200

#: Letters, then ASCII marks other than the apostrophe: the tokenizer splits these two by itself.
LETTERS_MARKS = re.compile(r"([^\W\d_]+)([!#$%&*+,./:;?@|~)\]}\-]*)")

LETTERS = re.compile(r"[^\W\d_]+")


def cut(text: str) -> list[str]:
    """The text cut at each space, tab and line break, which the tokenizer treats as word boundaries.

    Boundaries side by side leave empty words between them, which have no ids.
    """
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class TokenFile(NamedTuple):
    """One partition's files: path without ending, width of an id in bytes, ids before it."""

    name: str
    width: int
    n_ids: int
    base: int


class WordEncoder:
    """Encodes texts word by word with a tokenizer for which white space separates all tokens.

    Only words not met before reach the tokenizer, many at once; each word's last id is marked in
    the vocabulary by the word-end suffix, which is where the ids of joined words are cut.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.width = 2 if max(vocab.values()) < 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.is_end = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.is_end[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {"": b""}

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Ids of words of letters only, each of which is a single word to the tokenizer."""
        texts = [" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        for k, encoded in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype=self.dtype)
            group, ends = words[k * JOINED_WORDS : (k + 1) * JOINED_WORDS], (np.flatnonzero(self.is_end[ids]) + 1) * self.width
            if len(ends) != len(group):
                self.plain |= {w: self._alone(w) for w in group}
                continue
            data = ids.tobytes()
            self.plain |= {w: data[a:b] for w, a, b in zip(group, [0, *ends.tolist()], ends.tolist())}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.plain) > CACHED_WORDS:
            self.plain = {"": b""}
        new = [w for w in words if w not in self.known]
        split = {}
        for word in new:
            m = LETTERS_MARKS.fullmatch(word)
            # a letter that is taken apart can leave a mark that joins the punctuation behind it
            if m and (m[1].isascii() or not m[2] or LETTERS.fullmatch(self.tokenizer.normalizer.normalize_str(m[1]))):
                split[word] = (m[1].lower() if m[1].isascii() else m[1], m[2])
        self._learn_plain(list({letters for letters, _ in split.values()} - self.plain.keys()))
        for word in new:
            if word not in split:
                self.known[word] = self._alone(word)
                continue
            letters, marks = split[word]
            if marks not in self.plain:
                self.plain[marks] = self._alone(marks)
            self.known[word] = self.plain[letters] + self.plain[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian bytes."""
        words = [cut(t) for t in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> list[TokenFile]:
    """Encode every row of ``documents`` (doc_id, text) and write it, followed by ``end_id``, below ``folder``.

    ``folder`` must be shared by all executors (a local mount or a store that pyarrow reads).  Rows
    are in ascending order of doc_id, NULL first, rows of equal doc_id by text; NULL texts count as empty.  Only
    files of tasks that ended are named in the result, one entry per partition, so attempts that
    were lost or repeated leave unused files at most.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        own, offsets, docs = _encoder(tokenizer_path), [np.zeros(1, np.int64)], []
        end, written = np.array([end_id], dtype=own.dtype).tobytes(), 0
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    rows = batch.slice(first, 256)
                    encoded = own.encode(rows.column("text").fill_null("").to_pylist())
                    out.write(end.join([*encoded, b""]))
                    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // own.width + 1
                    offsets.append(written + np.cumsum(sizes))
                    written += int(sizes.sum())
                    docs.append(rows.column("doc_id").fill_null(NO_DOC_ID).to_numpy())
        if docs:
            for ending, values in (("offsets", offsets), ("docs", docs)):
                with store.open_output_stream(f"{root}/{name}.{ending}") as out:
                    out.write(np.concatenate(values).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": pa.array([task.partitionId()], pa.int32()), "name": [name], "width": pa.array([own.width], pa.int32()), "n_ids": pa.array([written], pa.int64())})

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files, base = [], 0
    for row in sorted(ordered.mapInArrow(write, "part int, name string, width int, n_ids long").collect()):
        files.append(TokenFile(f"{folder}/{row['name']}", row["width"], row["n_ids"], base))
        base += row["n_ids"]
    return files


def _mapped(path: str, dtype: str) -> np.ndarray:
    store, inner = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, dtype=dtype, mode="r")
    with store.open_input_file(inner) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            ids = _mapped(f"{file['name']}.ids", f"<u{file['width']}")
            offsets, docs = _mapped(f"{file['name']}.offsets", "<i8"), _mapped(f"{file['name']}.docs", "<i8")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), side="right")) - 1)
                spans = zip(offsets[first:last].tolist(), offsets[first + 1 : last + 1].tolist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs[first:last], mask=docs[first:last] == NO_DOC_ID),
                    "start": pa.array(file["base"] + offsets[first:last], pa.int64()),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in spans], pa.binary()),
                })
                first = last


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` is the number of ids of all documents before it; ``ids`` holds its ids, the end id
    included, as little-endian unsigned 32-bit integers.
    """
    names = spark.createDataFrame(files or [], "name string, width int, n_ids long, base long")
    return names.repartition(max(1, len(files))).mapInArrow(_read, "doc_id long, start long, ids binary")
