"""Per-text counts that several quality measures share."""

from __future__ import annotations

import numpy as np

from dimhistory.llm.text_arrays import BASE, TextBlock, mix, word_runs

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 3


def _counts(keys: np.ndarray) -> np.ndarray:
    """How often each entry of ``keys`` occurs among them, in their order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    out = np.empty(len(keys), np.int64)
    sizes = np.diff(np.append(first, len(keys)))
    out[order] = np.repeat(sizes, sizes)
    return out


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + text.astype(np.uint64) * BASE)


def characters(block: TextBlock) -> np.ndarray:
    """Marks the first byte of each code point."""
    return (block.data & 0xC0) != 0x80


def word_characters(block: TextBlock) -> np.ndarray:
    """Code points in words of each text."""
    starts = characters(block)
    total = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(starts, out=total[1:])
    per_word = total[block.ends] - total[block.starts]
    return np.bincount(block.word_doc, weights=per_word, minlength=block.n).astype(np.int64)


def lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""(start, end, text) of the \n-split lines that hold a word."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = np.where(block.data[ends - 1] == 10, ends - 1, ends) if len(starts) else ends[:0]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    return starts[filled], ends[filled], text[filled]


def duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    starts, ends, text = lines(block)
    keys = _within(block.span_hashes(starts, ends), text)
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=block.n) - np.bincount(text[first], minlength=block.n)


def repeated_words(block: TextBlock, hashes: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that their text has at least twice."""
    at, windows = word_runs(block, hashes, REPEAT_WORDS)
    at = at[_counts(_within(windows, block.word_doc[at])) > 1]
    marked = np.zeros(len(hashes), bool)
    for k in range(REPEAT_WORDS):
        marked[at + k] = True
    return np.bincount(block.word_doc[marked], minlength=block.n)
