"""Alignment of the tokens that two tokenizers make of the same text.

A byte-level BPE vocabulary (A) and a sentencepiece model (B) both encode a space and the text.  An
A token and a B token are linked where their byte ranges overlap; a place where tokens of both end
cuts the text into groups.

Places where a token of both begins with a space are anchors: they cut a text, once fully encoded, into
windows of ids, mostly a word each.  Windows repeat, so those of a block of texts are looked up by their
ids and each is aligned once.

How often an id pair is linked is counted over the whole corpus.  The counts are kept as sorted files,
and a second pass over the stored ids looks its own pairs up in one file after another, so neither the
number of documents nor that of pairs has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.llm.byte_pairs import WORD, vocabulary
from dimhistory.llm.storage import stored
from dimhistory.llm.text_arrays import slices

#: Bytes of text aligned together, and links looked up together; a longer text is taken alone.
BLOCK_BYTES, BLOCK_LINKS = 1 << 20, 1 << 20
#: Distinct id pairs that a task counts before it hands them on.
COUNTED_PAIRS = 2_000_000

_TYPES = {
    "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups_sha256": pa.string(), "a_ids": pa.binary(), "b_ids": pa.binary(), "pair": pa.int64(), "uses": pa.int64(),
}
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a_ids binary, b_ids binary, pair long, uses long"
)


def _rows(n: int, values: dict) -> pa.RecordBatch:
    columns = [pa.array(values[name], kind) if name in values else pa.nulls(n, kind) for name, kind in _TYPES.items()]
    return pa.RecordBatch.from_arrays(columns, names=list(_TYPES))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values; ``ends`` has the place after each stretch, with a 0 before the first."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])


def _ends(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Aligner:
    def __init__(self, byte_path: str, piece_path: str):
        tokens = vocabulary(byte_path)
        ordinary = {data: i for i, data in tokens.token_bytes.items() if i not in tokens.added.values()}
        self.a = tiktoken.Encoding("a", pat_str=WORD.pattern, mergeable_ranks=ordinary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        both = [tokens.token_bytes[i] for i in range(len(tokens.token_bytes))], self.b_bytes
        self.types = [np.min_scalar_type(len(t)) for t in both]
        self.sizes = [np.array(list(map(len, t)), np.int64) for t in both]
        self.spaced = [np.array([x.startswith(b" ") for x in t]) for t in both]
        # every id as written in a group: between others, and as the last of its side
        self.written = [f"{i}{mark}".encode() for t, marks in zip(both, (",|", ",;")) for i in range(len(t)) for mark in marks]
        self.written_sizes = np.array(list(map(len, self.written)), np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and B; none where a tokenizer does not give the text back."""
        data = b" " + text.encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if not text or self.a.decode_bytes(a) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            a = b = []
        return np.array(a, self.types[0]), np.array(b, self.types[1])

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Linked places in ``a`` and in ``b``, and whether the A token and the B token end there.

        The ends of all tokens cut the text into pieces, and each piece links the two tokens around it.
        """
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        marks = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 0), bool)
        marks[0, a_ends] = marks[1, b_ends] = True
        a_ending, b_ending = marks[:, marks.any(axis=0)]
        return np.cumsum(a_ending) - a_ending, np.cumsum(b_ending) - b_ending, a_ending, b_ending

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each linked id pair as A id * (size of B) + B id."""
        a_at, b_at, _, _ = self.links(a, b)
        return a[a_at].astype(np.int64) * len(self.b_bytes) + b[b_at]

    def wording(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The groups of each window, written out with a closing ';', and the places of links where a group ends."""
        a_at, b_at, a_ending, b_ending = self.links(a, b)
        closing = a_ending & b_ending
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[a_at[closing]] = b_last[b_at[closing]] = True
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before, b_before = _ends(np.bincount(a_group)), _ends(np.bincount(b_group))
        order = np.empty(len(a) + len(b), np.int64)
        a_places = np.arange(len(a)) + b_before[a_group]
        order[a_places] = a.astype(np.int64) * 2 + a_last
        order[np.arange(len(b)) + a_before[b_group + 1]] = (len(self.sizes[0]) + b.astype(np.int64)) * 2 + b_last
        joined, ends = b"".join(map(self.written.__getitem__, order.tolist())), _ends(self.written_sizes[order])
        cuts = ends[np.append(a_places, len(order))[a_ends]].tolist()
        return [joined[i:j] for i, j in zip(cuts, cuts[1:])], closing

    def block(self, doc_ids: pa.Array, texts: list[str]) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """The aligned documents, then every distinct id pair of theirs and how often it is linked."""
        encoded = [self.encode(text) for text in texts]
        a, b = (np.concatenate([pair[side] for pair in encoded]) for side in (0, 1))
        starts = [_ends(size[ids]) for size, ids in zip(self.sizes, (a, b))]
        anchors = np.intersect1d(*(s[:-1][spaced[ids]] for s, spaced, ids in zip(starts, self.spaced, (a, b))), assume_unique=True)
        of_text = starts[0][_ends([len(x) for x, _ in encoded])]
        cuts = np.union1d(anchors, of_text)  # the last one is the end of all texts
        a_cuts, b_cuts = ((np.searchsorted(s, cuts) * ids.itemsize).tolist() for s, ids in zip(starts, (a, b)))
        a_data, b_data = a.tobytes(), b.tobytes()
        places: dict[tuple[bytes, bytes], int] = {}
        keys = ((a_data[i:j], b_data[k:m]) for i, j, k, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]))
        used = np.array([places.setdefault(key, len(places)) for key in keys], np.int64)

        # each distinct window is aligned once, all of them side by side
        one_a, one_b = np.frombuffer(b"".join(k for k, _ in places), a.dtype), np.frombuffer(b"".join(k for _, k in places), b.dtype)
        a_ends = _ends([len(k) // a.itemsize for k, _ in places])
        wording, closing = self.wording(one_a, one_b, a_ends)
        a_at, _, _, _ = self.links(one_a, one_b)
        link_ends = np.searchsorted(a_at, a_ends)
        n_links, n_groups = np.diff(link_ends), _sums(closing, link_ends)
        pairs, which = np.unique(self.pairs(one_a, one_b), return_inverse=True)
        uses = np.bincount(which, np.repeat(np.bincount(used, minlength=len(places)), n_links), len(pairs)).astype(np.int64)

        windows = np.searchsorted(cuts, of_text)
        spans = list(zip(windows.tolist(), windows[1:].tolist()))
        digests = [hashlib.sha256(b"".join(map(wording.__getitem__, used[i:j].tolist()))[:-1]).hexdigest() if j > i else "" for i, j in spans]
        documents = _rows(len(texts), {
            "doc_id": doc_ids, "n_a": [len(x) for x, _ in encoded], "n_b": [len(x) for _, x in encoded],
            "n_groups": _sums(n_groups[used], windows), "n_links": _sums(n_links[used], windows),
            "groups_sha256": digests, "a_ids": [x.tobytes() for x, _ in encoded], "b_ids": [x.tobytes() for _, x in encoded],
        })
        return documents, pairs, uses


@lru_cache(maxsize=2)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, which = np.unique(np.concatenate([p for p, _ in counts]), return_inverse=True)
    return pairs, np.bincount(which, np.concatenate([n for _, n in counts]), len(pairs)).astype(np.int64)


@lru_cache(maxsize=1)
def _counts(path: str) -> tuple[np.ndarray, ...]:
    store, inner = fs.FileSystem.from_uri(path)
    table = pq.read_table(inner, columns=["pair", "count", "best"], filesystem=store)
    return tuple(table[name].to_numpy() for name in table.column_names)


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum of every row of ``documents``.

    ``n_links`` counts linked token pairs, ``count_sum`` adds up how often each of their id pairs is linked
    in the whole corpus, and ``n_best`` counts the links whose id pair is the most frequent one of its B id,
    ties included.  ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2`` in decimal ids.

    Special tokens' strings in a text are ordinary text.  NULL and empty texts, and texts that a tokenizer does
    not give back byte for byte, have no tokens: zeros and an empty digest.  Repeated rows each count; other
    columns are ignored.  ``byte_path`` and ``piece_path`` name the vocabulary files, readable on every executor.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = _aligner(byte_path, piece_path), []
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text").fill_null("")
            for first, last in slices(batch.column("size").to_numpy(), BLOCK_BYTES):
                aligned, *found = own.block(doc_ids.slice(first, last - first), texts.slice(first, last - first).to_pylist())
                yield aligned
                counts.append(tuple(found))
                if sum(len(pairs) for pairs, _ in counts) > COUNTED_PAIRS:
                    counts = [_merged(counts)]
                    if len(counts[0][0]) > COUNTED_PAIRS // 2:
                        yield _rows(len(counts[0][0]), dict(zip(("pair", "uses"), counts.pop())))
        if counts:
            pairs, uses = _merged(counts)
            yield _rows(len(pairs), {"pair": pairs, "uses": uses})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    aligned = stored(texts.mapInArrow(align, ALIGNED), "aligned-tokens")
    counts = aligned.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("uses").alias("count"))
    b_id = F.col("pair") % sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))  # as many rows as B has ids, at most
    rated = counts.join(F.broadcast(highest), b_id == F.col("b_id")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    files = stored(rated.repartitionByRange("pair").sortWithinPartitions("pair"), "rated-pairs").inputFiles()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(byte_path, piece_path)
        for batch in batches:
            for first, last in slices(batch.column("n_links").to_numpy(), BLOCK_LINKS):
                rows = batch.slice(first, last - first)
                a, b = (np.frombuffer(b"".join(rows.column(f"{side}_ids").to_pylist()), own.types[k]) for k, side in enumerate("ab"))
                pairs, which = np.unique(own.pairs(a, b), return_inverse=True)
                count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
                for path in files:
                    known, times, highest = _counts(path)
                    i, j = np.searchsorted(pairs, known[[0, -1]] + [0, 1]) if len(known) else (0, 0)
                    at = np.searchsorted(known, pairs[i:j])
                    count[i:j], best[i:j] = times[at], highest[at]
                ends = _ends(rows.column("n_links").to_numpy())
                columns = {name: rows.column(name) for name in list(_TYPES)[:6]}
                yield pa.RecordBatch.from_pydict(columns | {"n_best": _sums(best[which], ends), "count_sum": _sums(count[which], ends)})

    return aligned.where("pair IS NULL").drop("pair", "uses").mapInArrow(
        rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    )
