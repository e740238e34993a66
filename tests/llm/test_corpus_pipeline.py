"""Stages of the corpus pipeline on small tables."""

import base64
import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


# Invented texts.
FIRST, SECOND, THIRD = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")


def test_each_row_is_kept_by_its_own_text(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, FIRST), (None, "too short"), (1, SECOND), (1, "too short"), (2, None), (3, THIRD), (3, THIRD)]
    kept = corpus_pipeline.keep_good_documents(spark, documents(spark, rows), str(tmp_path)).collect()
    assert sorted(tuple(r) for r in kept if r["doc_id"]) == [(i, t, "en", "web", len(t)) for i, t in ((1, SECOND), (3, THIRD), (3, THIRD))]
    assert [r["text"] for r in kept if r["doc_id"] is None] == [FIRST]


def test_one_row_of_each_near_duplicate_component_stays(spark):
    rows = [(1, FIRST), (1, FIRST), (2, SECOND), (3, SECOND + " more"), (3, THIRD), (None, FIRST), (None, "without an id"), (5, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, "without an id"), (1, FIRST), (2, SECOND), (3, THIRD), (5, "")]


# The keys are random bytes, made up for the test.
BODY = base64.b64encode(np.random.default_rng(6).bytes(400)).decode()
LINES = [BODY[k : k + 64] for k in range(0, len(BODY), 64)]
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
HEADERS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0011", ""]
KEYS = {
    "whole": "\n".join([BEGIN, *LINES, END]),
    "with headers": "\r\n".join([BEGIN, *HEADERS, *LINES, END]),
    "in one line": "\\n".join([BEGIN, *LINES, END]),
    "without an end": "\n".join([BEGIN, *LINES]),
    "with headers, without an end": "\n".join([BEGIN, *HEADERS, *LINES]),
    "indented, without an end": "\n    ".join([BEGIN, *LINES]),
    "in one line, without an end": "\\r\\n".join([BEGIN, *LINES]),
    "cut before another": "\n".join([BEGIN, *LINES[:3], BEGIN, *LINES, END]),
}


def test_no_part_of_a_private_key_is_left(spark):
    rows = [(k, f"Text before.\n{key}\nText after it.") for k, key in enumerate(KEYS.values())]
    clean = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, documents(spark, rows), "").collect()}
    for k, name in enumerate(KEYS):
        mark = "[private_key]\n[private_key]" if name == "cut before another" else "[private_key]"
        assert clean[k]["text"] == f"Text before.\n{mark}\nText after it.", name
        assert clean[k]["n_chars"] == len(clean[k]["text"])


def test_text_about_private_keys_stays(spark):
    text = f"A file with the line {BEGIN} holds a key.\nThe next lines are encoded."
    clean = corpus_pipeline.redact_secrets(spark, documents(spark, [(1, text)]), "").first()["text"]
    assert clean == text.replace(BEGIN, "[private_key]")


def test_encoding_keeps_every_row_and_gives_the_librarys_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Some words, don't split \t them", "<|endoftext|>x", "y" * 5000, "é \U0001F600", "same", "same"]
    docs = spark.createDataFrame([(i if i else None, t, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, ids int")
    want = Counter(tuple(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts)
    encoded = corpus_pipeline.encode_documents(spark, docs, "").collect()
    assert Counter(tuple(r.ids) for r in encoded) == want and all(r.n_tokens == len(r.ids) for r in encoded)
    assert corpus_pipeline.encode_documents(spark, docs.limit(0), "").collect() == []
