"""Matching of renumbered units against a direct walk of the same rules."""

import random
import unicodedata

from dimhistory.operators.rekeying import match_rekeyed

SCHEMA = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, place string, edits int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def walk(old, new):
    """Every pair of children compared, below one matched pair of parents after the other."""
    def units(rows):
        best = {}
        for key, parent, name, level, *_ in rows:
            rank = [(True, v) if v is not None else (False,) for v in (parent, name, level)]
            if key is not None and (key not in best or rank > best[key][0]):
                best[key] = rank, parent, None if name is None else unicodedata.normalize("NFC", name).lower(), level
        return {key: row[1:] for key, row in best.items()}

    old, new, matched, todo = units(old), units(new), {}, [(None, None)]
    while todo:
        above, beside = todo.pop()
        pairs = [
            (distance(a[1], b[1]), x, y)
            for x, a in old.items() if a[0] == above and a[1] is not None
            for y, b in new.items() if b[0] == beside and b[1] is not None and a[2] == b[2] is not None
        ]
        used = set()
        for edits, x, y in sorted(p for p in pairs if p[0] <= 2):
            if x not in matched and y not in used:
                matched[x] = y, edits
                used.add(y)
                todo.append((x, y))
    return {(x, y, edits) for x, (y, edits) in matched.items()}


def altered(draw, name):
    for _ in range(draw.randrange(4)):
        k = draw.randrange(len(name) + 1)
        name = draw.choice([name[:k] + name[k + 1 :], name[:k] + draw.choice("abü") + name[k:], name[:k] + "b" + name[k + 1 :]])
    return name


def test_equals_a_direct_walk(spark):
    draw = random.Random(11)
    old = [(f"{i}", None if i < 4 else f"{draw.randrange(min(i, 12))}", "".join(draw.choice("abcdÜ") for _ in range(draw.randrange(9))), 2 if i < 4 else 3 + (i > 70), "x", 9) for i in range(150)]
    new = [(f"n{i}", p and f"n{p}", altered(draw, n), level, "y", 8) for i, p, n, level, *_ in old if draw.random() < 0.95]
    odd = [(None, None, "a", 2, "", 0), ("700", "700", "own parent", 3, "", 0), ("701", None, None, 2, "", 0), ("702", None, "level", None, "", 0), ("703", None, "long " * 900, 2, "", 0), ("704", None, "Über", 2, "", 0)]
    old += [*odd, ("5", None, "zz", 3, "", 0), old[7]]
    new += [*odd[:4], ("n703", None, "long " * 899 + "lon", 2, "", 0), ("n704", None, "Über", 2, "", 0), new[9]]
    got = [tuple(r) for r in match_rekeyed(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()]
    want = walk(old, new)
    assert len(want) > 50 and {edits for *_, edits in want} == {0, 1, 2}
    assert len(got) == len(set(got)) and set(got) == want


def test_an_empty_snapshot_matches_nothing(spark):
    units = spark.createDataFrame([("1", None, "a", 2, "", 0)], SCHEMA)
    assert match_rekeyed(units, units.limit(0)).collect() == []
