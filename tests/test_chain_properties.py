"""Ancestor chains and compaction over random inputs, against direct Python statements."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimhistory.operators import ancestry
from tests.test_hierarchy_reports import walk

SNAPSHOT_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int"
HISTORY_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, VALID_FROM date, VALID_TO date"


@st.composite
def parent_maps(draw):
    keys = [f"u{i}" for i in range(draw(st.integers(1, 25)))]
    targets = st.one_of(st.none(), st.sampled_from(keys), st.just("elsewhere"))
    return [(k, draw(targets)) for k in keys]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parent_maps())
def test_chains_match_a_direct_walk(spark, parents):
    snapshot = [(k, p, f"n{k}", 5) for k, p in parents]
    df = spark.createDataFrame(snapshot, SNAPSHOT_DDL)
    chains = ancestry.chains(df)
    got = {r.OSM_ID: (list(r.path), r.end) for r in ancestry.ancestry(chains).collect()}
    assert got == walk(snapshot)
    sizes = {r.OSM_ID: (r.children, r.descendants) for r in ancestry.subtree_sizes(df, chains).collect()}
    want = walk(snapshot)
    children = Counter(p for k, p in parents if p is not None and p != k)
    descendants = Counter(a for path, _ in want.values() for a in path)
    assert sizes == {k: (children[k], descendants[k]) for k, _ in parents}


def python_compact(rows):
    out = []
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[4], r[5], r[2] or "", r[1] or "", r[3])):
        by_key.setdefault(r[0], []).append(r)
    for versions in by_key.values():
        run = list(versions[0])
        for v in versions[1:]:
            if v[4] == run[5] + dt.timedelta(days=1) and v[1] == run[1] and v[2] == run[2]:
                run[5], run[3] = v[5], v[3]
            else:
                out.append(tuple(run))
                run = list(v)
        out.append(tuple(run))
    return Counter(out)


@st.composite
def histories(draw):
    rows = []
    for k in range(draw(st.integers(1, 6))):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=draw(st.integers(0, 30)))
        for _ in range(draw(st.integers(1, 5))):
            length = draw(st.integers(0, 20))
            end = day + dt.timedelta(days=length)
            rows.append((f"k{k}", draw(st.sampled_from(["p", "q", None])), draw(st.sampled_from(["a", "b", None])),
                         draw(st.sampled_from([4, 6])), day, end))
            day = end + dt.timedelta(days=draw(st.sampled_from([1, 1, 1, 3])))
    return rows


@st.composite
def overlapping_histories(draw):
    rows = []
    for k in range(draw(st.integers(1, 4))):
        for _ in range(draw(st.integers(1, 7))):
            start = dt.date(2020, 1, 1) + dt.timedelta(days=draw(st.integers(0, 40)))
            end = start + dt.timedelta(days=draw(st.integers(0, 25)))
            if draw(st.integers(0, 4)) == 0:
                end = dt.date(9999, 12, 31)
            rows.append((f"k{k}", draw(st.sampled_from(["p", None])), draw(st.sampled_from(["a", "b", None])), 6, start, end))
    return rows


def python_overlaps(rows):
    def order(r):
        return (r[4], r[5], (r[2] is not None, r[2] or ""), (r[1] is not None, r[1] or ""), r[3])

    out = Counter()
    versions = sorted(set(rows), key=lambda r: (r[0],) + order(r))
    for i, a in enumerate(versions):
        for b in versions[i + 1:]:
            if a[0] == b[0] and a[4] <= b[5] and b[4] <= a[5]:
                days = (min(a[5], b[5]) - max(a[4], b[4])).days + 1
                out[(a[0], a[4], a[5], b[4], b[5], days)] += 1
    return out


def python_gaps(rows):
    out = set()
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[4], r[5])):
        by_key.setdefault(r[0], []).append(r)
    for key, versions in by_key.items():
        reach = None
        for v in versions:
            if reach is not None and (v[4] - reach).days > 1:
                start = reach + dt.timedelta(days=1)
                end = v[4] - dt.timedelta(days=1)
                out.add((key, start, end, (end - start).days + 1))
            reach = v[5] if reach is None else max(reach, v[5])
    return Counter(out)
