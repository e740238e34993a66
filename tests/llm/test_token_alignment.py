"""Token alignment against a direct walk over the tokenizers' own ids."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dimhistory.llm import token_alignment
from dimhistory.llm.byte_pairs import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(rows):
    """Every byte's A and B token, from which links and groups follow."""
    a_model = Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    texts, counts = {}, Counter()
    for number, (_, text) in enumerate(rows):
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            texts[number] = ([], [], [], [])
            continue
        a_at = [k for k, data in enumerate(a_bytes) for _ in data]
        b_at = [k for k, data in enumerate(b_bytes) for _ in data]
        linked = sorted(set(zip(a_at, b_at)))
        groups, first = [], (0, 0)
        for i, (k, m) in enumerate(linked):
            if i + 1 == len(linked) or (linked[i + 1][0] > k and linked[i + 1][1] > m):
                groups.append(",".join(map(str, a[first[0] : k + 1])) + "|" + ",".join(map(str, b[first[1] : m + 1])))
                first = (k + 1, m + 1)
        pairs = [(a[k], b[m]) for k, m in linked]
        counts.update(pairs)
        texts[number] = (a, b, groups, pairs)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return Counter(
        (
            doc_id, len(a), len(b), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
        )
        for (doc_id, _), (a, b, groups, pairs) in zip(rows, texts.values())
    )


ODD = [
    None, "", " ", "a", "  two  spaces \t and\r\n tabs ", "<|endoftext|> <s> </s> <unk> <0x41> ▁", "İstanbul हिन्दी 日本語の文 \U0001F468‍\U0001F469",
    "unbroken" * 3000, " 　x\u0085", "same text here", "same text here", "é é ﬁ ① \x00 \x1c",
]


@pytest.mark.parametrize("block_bytes", [60, 8 << 20])
def test_equals_a_walk_over_all_bytes(spark, data_root, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()] if block_bytes > 60 else []
    rows = [(i, text) for i, text in enumerate(ODD + texts)] + [(None, "no id"), (3, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS windows")
    result = token_alignment.align_tokens(documents, *PATHS).collect()
    assert Counter(tuple(r) for r in result) == brute_force(rows)


def test_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []
