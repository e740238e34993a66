"""The filter audit against applying every order of the filters to every document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from dimhistory.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(documents, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    failed = []
    for doc_id, part, text in documents:
        text = text or ""
        words = WORD.findall(text)
        failed.append({
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in documents),
        })
    rows, removed_by = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = [True] * len(documents)
        for step, name in enumerate(order, 1):
            for part in {p or "" for _, p, _ in documents}:
                row = rows[part, order, step] = Counter()
                for k, (doc_id, own, _) in enumerate(documents):
                    if (own or "") != part:
                        continue
                    fails = failed[k][name]
                    row["redundant"] += fails and not left[k]
                    row["unique_fails"] += fails and sum(failed[k].values()) == 1
                    if fails and left[k]:
                        left[k] = False
                        row["removed"] += 1
                        removed_by[part, name] += 1
                        row["good_lost"] += doc_id in good
                        row["toxic_lost"] += doc_id in toxic
                    row["kept"] += left[k]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(*key, *(row[n] for n in names), removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def long_text(k, tail=""):
    return " ".join(f"wörd{k}x{i}" for i in range(120)) + tail


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_equals_applying_all_orders(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(filter_audit, "BLOCK_BYTES", block_bytes)
    texts = [
        None, "", " \t", "a a a a a", "ABC def", "x # y", long_text(1), long_text(1), long_text(2, " A"), long_text(2, " a"), "same " * 150, "SAME " * 150,
        long_text(3, " 日本 \U0001F600|"), long_text(4, "\x0b\x0c\x1c\x85 end"), "é" * 40 + "ABCDE", "é" * 45 + "ABCDE", long_text(5) * 30,
    ]
    documents = [(i, ["en", "de", None][i % 3], t) for i, t in enumerate(texts + texts[5:9])]
    documents += [documents[6], documents[7], (None, "en", long_text(1)), (None, "fr", long_text(9))]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 18)] + [(3, 1, None), (7, None, 1)]
    table = spark.createDataFrame(documents, "doc_id long, part string, text string").selectExpr("*", "0 AS failed", "'x' AS quality")
    result = filter_audit.audit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r) for r in result.collect()} == brute_force(documents, labels)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame([(1, "en", "x")], "doc_id long, part string, text string")
    assert filter_audit.audit(documents.limit(0), labels).collect() == []
    assert filter_audit.audit(documents, labels).count() == 600
