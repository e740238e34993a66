"""A byte-level byte-pair vocabulary, its word splitting and its merging.

Reads a ``tokenizers`` JSON file of a byte-level BPE model without a normaliser.  A text is cut at
the strings of added tokens, then into chunks (a run without white space with the space before it,
or white space) and each chunk into the words that the model merges by themselves.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex

#: The Unicode White_Space characters.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
#: The word pattern of byte-level BPE models.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CACHED_CHUNKS = 400_000
CACHED_LENGTH = 48


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, to_byte = stored["model"], {c: b for b, c in enumerate(byte_characters())}
        ids = model["vocab"]
        #: Bytes of each token id; added tokens stand for their own text.
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.added.items()}
        self.first_ids = [ids[c] for c in byte_characters()]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: Rank of a pair of ids, and the id that each rank makes of it.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.cut_at_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def parts(self, text: str) -> list[str]:
        """Ordinary texts at even places, strings of added tokens between them."""
        return self.cut_at_added.split(text) if self.cut_at_added else [text]

    def merge(self, data: bytes) -> tuple[list[int], int]:
        """The symbols of one word after all merges, and how many merges there were.

        The lowest-ranked neighbouring pair, leftmost among equals, is always next on a heap;
        symbols are a linked list, in which a merged symbol's second place holds -1.
        """
        ranks, made, first = self.ranks, self.made, self.first_ids
        symbols = [first[b] for b in data]
        n = len(symbols)
        heap = [r << 32 | i for i in range(n - 1) if (r := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        if not heap:
            return symbols, 0
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            top = heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = made[rank], -1
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, r << 32 | h)
        return symbols, merges


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Remembered(dict):
    """Results of a function of short strings; starts afresh when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[key] = value
        return value
