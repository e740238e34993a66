"""The merge rules on small hand-built inputs: the golden run, the NULL matrix, refusals, quirks kept.

All names and ids below are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter

import pytest

from dimhistory.operators import scd2

D = dt.date(2024, 3, 1)
OPEN = dt.date(9999, 12, 31)
SNAPSHOT_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int"
HISTORY_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, VALID_FROM date, VALID_TO date"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def d(text):
    return dt.date.fromisoformat(text)


def write_extract(root, level, header, lines, stamp="20240301020500", delivery=None):
    folder = os.path.join(root, "extracts", "2024-03-01", f"{stamp}-{delivery or 100 + level}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"admin_lev{level}.txt"), "w", encoding="utf-8") as f:
        f.write(";".join(header) + "\n")
        for line in lines:
            f.write(";".join(line.get(h, "") for h in header) + "\n")


GOLDEN_EXTRACTS = {
    2: [{"OSM_ID": "1", "NAME": "Country"}],
    3: [],
    4: [
        {"OSM_ID": "10", "NAME": "North", "ADMIN_L2D": "1"},
        {"OSM_ID": "11", "NAME": "South", "ADMIN_L2D": "1"},
    ],
    5: [],
    6: [
        {"OSM_ID": "20", "NAME": "Newtown", "ADMIN_L2D": "1", "ADMIN_L4D": "10"},
        {"OSM_ID": "21", "NAME": "Riverside", "ADMIN_L2D": "1", "ADMIN_L4D": "11"},
        {"OSM_ID": "23", "NAME": "Named", "ADMIN_L2D": "1", "ADMIN_L4D": "11"},
    ],
    8: [
        {"OSM_ID": "24", "NAME": "Lakeside", "ADMIN_L2D": "1", "ADMIN_L4D": "11"},
        {"OSM_ID": "30", "NAME": "Заречье", "ADMIN_L2D": "1", "ADMIN_L4D": "10", "ADMIN_L6D": "20"},
    ],
    9: [],
}
CANONICAL = ["OSM_ID", "NAME", "ADMIN_L2D", "ADMIN_L3D", "ADMIN_L4D", "ADMIN_L5D", "ADMIN_L6D",
             "ADMIN_L8D", "ADMIN_L9D", "ADMIN_L10D"]
HISTORY_BEFORE = """OSM_ID;PAR_OSM_ID;NAME;LEVEL;VALID_FROM;VALID_TO
1;;Country;2;2024-01-01;31-12-9999
10;1;North;4;2024-01-01;31-12-9999
11;1;Southland;4;2023-01-01;2023-12-31
11;1;South;4;2024-01-01;31-12-9999
20;10;Oldtown;6;2024-01-01;31-12-9999
21;10;Riverside;6;2024-01-01;31-12-9999
22;11;Ghost;6;2024-01-01;31-12-9999
23;11;;6;2024-01-01;31-12-9999
24;11;Lakeside;6;2024-01-01;31-12-9999
"""
HISTORY_AFTER = [
    ("1", None, "Country", 2, "2024-01-01", "9999-12-31"),
    ("10", "1", "North", 4, "2024-01-01", "9999-12-31"),
    ("11", "1", "Southland", 4, "2023-01-01", "2023-12-31"),
    ("11", "1", "South", 4, "2024-01-01", "9999-12-31"),
    ("20", "10", "Oldtown", 6, "2024-01-01", "2024-02-29"),
    ("20", "10", "Newtown", 6, "2024-03-01", "9999-12-31"),
    ("21", "10", "Riverside", 6, "2024-01-01", "2024-02-29"),
    ("21", "11", "Riverside", 6, "2024-03-01", "9999-12-31"),
    ("22", "11", "Ghost", 6, "2024-01-01", "2024-03-01"),
    ("23", "11", None, 6, "2024-01-01", "2024-02-29"),
    ("23", "11", "Named", 6, "2024-03-01", "9999-12-31"),
    ("24", "11", "Lakeside", 6, "2024-01-01", "9999-12-31"),
    ("30", "20", "Заречье", 8, "2024-03-01", "9999-12-31"),
]


def golden_work(tmp_path):
    root = str(tmp_path)
    for i, (level, lines) in enumerate(GOLDEN_EXTRACTS.items()):
        header = CANONICAL if i % 2 == 0 else list(reversed(CANONICAL))
        write_extract(root, level, header, lines)
    os.makedirs(os.path.join(root, "history"))
    with open(os.path.join(root, "history", "part-00000.csv"), "w", encoding="utf-8") as f:
        f.write(HISTORY_BEFORE)
    return root


def typed(expected):
    return Counter((k, p, n, lv, d(a), d(b)) for k, p, n, lv, a, b in expected)


def test_null_matrix(spark):
    values = {"same": ("a", "a"), "differs": ("a", "b"), "nulls": (None, None), "set": (None, "a"), "cleared": ("a", None)}
    snapshot, history = [], []
    for i, (nk, (n_old, n_new)) in enumerate(values.items()):
        for j, (pk, (p_old, p_new)) in enumerate(values.items()):
            key = f"k{i}{j}"
            snapshot.append((key, p_new, n_new, 6))
            history.append((key, p_old, n_old, 6, d("2024-01-01"), OPEN))
    merged = scd2.merge(spark.createDataFrame(snapshot, SNAPSHOT_DDL), spark.createDataFrame(history, HISTORY_DDL), D)
    out = merged.collect()
    assert len(out) == 46
    kept = {r.OSM_ID for r in out if r.VALID_FROM == d("2024-01-01") and r.VALID_TO == OPEN}
    assert kept == {"k00", "k02", "k20", "k22"}


@pytest.mark.parametrize(
    "snapshot,history,message",
    [
        ([(None, "1", "x", 6)], [], "NULL key"),
        ([("a", "1", "x", 6), ("a", "1", "y", 6)], [], "repeats key"),
        ([("a", "1", "x", 6)], [("a", "1", "x", 6, d("2024-01-01"), OPEN), ("a", "1", "y", 6, d("2024-02-01"), OPEN)], "two open versions"),
        ([("a", "1", "x", 6)], [("a", "1", "x", 6, None, OPEN)], "VALID_FROM"),
        ([("a", "1", "x", 6)], [("a", "1", "x", 6, d("2024-01-01"), None)], "VALID_TO"),
        ([("a", "1", "x", 6)], [("a", "1", "x", 6, d("2024-02-01"), d("2024-01-01"))], "inverted"),
        ([("a", "1", "x", 6)], [("a", "1", "x", 6, d("2024-03-05"), OPEN)], "after the run date"),
    ],
)
def test_refusals(spark, snapshot, history, message):
    merged = scd2.merge(spark.createDataFrame(snapshot, SNAPSHOT_DDL), spark.createDataFrame(history, HISTORY_DDL), D)
    with pytest.raises(Exception, match=message):
        merged.collect()


def test_filters_on_a_merge_refuse_no_sound_version(spark):
    """A value asked for later says nothing about the other versions, which the merge still checks."""
    history = spark.createDataFrame(
        [("1", None, "Old", 4, d("2023-01-01"), d("2023-06-30")), ("1", None, "New", 4, d("2023-07-01"), OPEN)], HISTORY_DDL
    )
    merged = scd2.merge(spark.createDataFrame([("1", None, "New", 4)], SNAPSHOT_DDL), history, D)
    assert [r.NAME for r in merged.filter(merged.VALID_TO == OPEN).collect()] == ["New"]
    assert merged.filter(merged.VALID_FROM == d("2024-05-01")).count() == 0


def test_quirks_kept(spark):
    history = [
        ("lvl", "1", "x", 6, d("2024-01-01"), OPEN),     # only LEVEL changes: old row kept
        ("gone", "1", "x", 6, d("2024-01-01"), OPEN),    # deleted: closes on D, not D-1
        ("case", "1", "North", 6, d("2024-01-01"), OPEN),  # case-only change is a change
    ]
    snapshot = [("lvl", "1", "x", 8), ("case", "1", "NORTH", 6), ("7", "1", "a", 6), ("07", "1", "b", 6)]
    out = rows(scd2.merge(spark.createDataFrame(snapshot, SNAPSHOT_DDL), spark.createDataFrame(history, HISTORY_DDL), D))
    assert out[("lvl", "1", "x", 6, d("2024-01-01"), OPEN)] == 1
    assert out[("gone", "1", "x", 6, d("2024-01-01"), D)] == 1
    assert out[("case", "1", "North", 6, d("2024-01-01"), d("2024-02-29"))] == 1
    assert out[("case", "1", "NORTH", 6, D, OPEN)] == 1
    assert out[("7", "1", "a", 6, D, OPEN)] == 1 and out[("07", "1", "b", 6, D, OPEN)] == 1


def test_update_twice_on_one_day_keeps_one_version(spark):
    history = spark.createDataFrame([("a", "1", "x", 6, d("2024-01-01"), OPEN)], HISTORY_DDL)
    first = scd2.merge(spark.createDataFrame([("a", "1", "y", 6)], SNAPSHOT_DDL), history, D)
    second = rows(scd2.merge(spark.createDataFrame([("a", "1", "z", 6)], SNAPSHOT_DDL), first, D))
    assert second == Counter({("a", "1", "x", 6, d("2024-01-01"), d("2024-02-29")): 1, ("a", "1", "z", 6, D, OPEN): 1})


def test_deleted_and_restored_on_one_day(spark):
    history = spark.createDataFrame([("a", "1", "x", 6, d("2024-01-01"), OPEN)], HISTORY_DDL)
    gone = scd2.merge(spark.createDataFrame([], SNAPSHOT_DDL), history, D)
    back = rows(scd2.merge(spark.createDataFrame([("a", "1", "x", 6)], SNAPSHOT_DDL), gone, D))
    assert back == Counter({("a", "1", "x", 6, d("2024-01-01"), D): 1, ("a", "1", "x", 6, D, OPEN): 1})


def test_parent_choice(spark):
    from dimhistory.operators.hierarchy import dictionary_rows

    cols = ["OSM_ID", "NAME"] + [f"ADMIN_L{lv}D" for lv in range(2, 11)] + ["file_level"]
    lines = [
        ["a", "n", "1", "", "", "", "", "", "", "", "", 6],          # only level 2
        ["b", "n", "1", "", "", "", "", "77", "", "", "", 8],        # only level 7 besides 2: 7 never counts
        ["c", "n", "1", "", "", "", "", "77", "", "", "99", 9],      # level 10 is a candidate
        ["d", "n", "1", "", "", "", "d", "", "", "", "", 6],         # own id in own level: own parent
        ["e", "n", "", "", "", "", "", "", "", "", "", 2],           # a root
    ]
    df = spark.createDataFrame(lines, ", ".join(f"{c} string" if c != "file_level" else "file_level int" for c in cols))
    got = {r.OSM_ID: r.PAR_OSM_ID for r in dictionary_rows(df).collect()}
    assert got == {"a": "1", "b": "1", "c": "99", "d": "d", "e": None}


def test_command_line_refresh(spark, tmp_path, capsys):
    from dimhistory.__main__ import main

    work = golden_work(tmp_path)
    assert main(["refresh-csv", work, "--run-date", "2024-03-01"]) == 0
    assert "13 history rows" in capsys.readouterr().out
