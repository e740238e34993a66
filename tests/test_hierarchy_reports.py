"""Hierarchy reports agree with SQL, or with a direct walk of the chains in Python."""

from collections import Counter

import pytest

from dimhistory.plans import hierarchy_reports as hr
from dimhistory.plans import merge_reports as mr
from tests.compare import assert_same, duckdb_rows

CASES = [
    (hr.unit_ancestry, hr.UNIT_ANCESTRY_SQL),
    (hr.unit_full_names, hr.UNIT_FULL_NAMES_SQL),
    (hr.subtree_sizes, hr.SUBTREE_SIZES_SQL),
    (hr.units_per_country, hr.UNITS_PER_COUNTRY_SQL),
    (hr.changes_by_country, hr.CHANGES_BY_COUNTRY_SQL),
    (hr.orphan_units, hr.ORPHAN_UNITS_SQL),
    (hr.self_parent_units, hr.SELF_PARENT_UNITS_SQL),
    (hr.parent_level_check, hr.PARENT_LEVEL_CHECK_SQL),
    (hr.history_orphans, hr.HISTORY_ORPHANS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    path = f"{data_root}/{folder}"
    assert_same(query(spark, path), path, sql)


def walk(snapshot):
    """Brute-force chains: id -> (path, end)."""
    parent = {k: p for k, p, _, _ in snapshot}
    out = {}
    for k in parent:
        path, cur = [], parent[k]
        while True:
            if cur is None:
                end = "root"
                break
            if cur == k or cur in path:
                end = "cycle"
                break
            if cur not in parent:
                end = "orphan"
                break
            path.append(cur)
            cur = parent[cur]
        out[k] = (path, end)
    return out


@pytest.fixture(scope="module")
def brute(sf001):
    rows = list(duckdb_rows(sf001, mr.HIERARCHY_SNAPSHOT_SQL).elements())
    return rows, walk(rows)


def test_unit_ancestry(spark, sf001, brute):
    _, chains = brute
    got = {r.OSM_ID: (list(r.path), r.depth, r.root_id, r.end) for r in hr.unit_ancestry(spark, sf001).collect()}
    want = {k: (p, len(p), p[-1] if p else k, e) for k, (p, e) in chains.items()}
    assert got == want


def test_full_names_and_subtrees(spark, sf001, brute):
    rows, chains = brute
    name = {k: n for k, _, n, _ in rows}
    want_names = {}
    for k, (p, _) in chains.items():
        parts = [name[a] for a in reversed(p) if name[a] is not None] + ([name[k]] if name[k] is not None else [])
        want_names[k] = " / ".join(parts) if parts else None
    got_names = {r.OSM_ID: r.full_name for r in hr.unit_full_names(spark, sf001).collect()}
    assert got_names == want_names

    children = Counter(p for k, p, _, _ in rows if p is not None and p != k)
    desc = Counter(a for p, _ in chains.values() for a in p)
    got = {r.OSM_ID: (r.children, r.descendants) for r in hr.subtree_sizes(spark, sf001).collect()}
    assert got == {k: (children[k], desc[k]) for k, _, _, _ in rows}


def test_units_per_country(spark, sf001, brute):
    rows, chains = brute
    name = {k: n for k, _, n, _ in rows}
    want = Counter()
    for k, _, _, level in rows:
        p, _ = chains[k]
        root = p[-1] if p else k
        want[(root, name[root], level)] += 1
    got = {(r.root_id, r.root_name, r.LEVEL): r.units for r in hr.units_per_country(spark, sf001).collect()}
    assert got == dict(want)


def test_changes_by_country(spark, sf001, brute):
    _, chains = brute
    root = {k: (p[-1] if p else k) for k, (p, _) in chains.items()}
    want = Counter()
    for k, ct, _, _, old_par, _, _, _ in duckdb_rows(sf001, mr.CHANGE_REPORT_SQL).elements():
        owner = root.get(old_par) if ct == "delete" else root[k]
        want[(owner, ct)] += 1
    got = {(r.root_id, r.change_type): r.keys for r in hr.changes_by_country(spark, sf001).collect()}
    assert got == dict(want)


def test_join_on_a_hot_parent_is_split(spark):
    """Half of all units share one parent: Spark must deal that parent's rows to several tasks."""
    from dimhistory.operators.joins import lookup_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        units = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS parent")
        joined = lookup_join(units, spark.range(60_000).selectExpr("id AS key", "id * 2 AS twice"), "parent", "key", "left")
        rows = joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    assert len(rows) == 60_000 and all(r.twice == 2 * r.parent for r in rows)


def test_every_snapshot_row_gets_a_chain_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    rows = duckdb_rows(folder, mr.HIERARCHY_SNAPSHOT_SQL)
    got = Counter(r.OSM_ID for r in hr.unit_ancestry(spark, folder).collect())
    assert got == Counter(k for k, _, _, _ in rows.elements())


def test_chains_on_built_shapes(spark):
    from dimhistory.operators import ancestry

    # made-up units: a chain 40 deep, cycles of length 1, 2 and 5, a tail running into a cycle,
    # an orphan chain and a few roots
    rows = [("c0", None)] + [(f"c{i}", f"c{i - 1}") for i in range(1, 40)]
    rows += [("s", "s"), ("p", "q"), ("q", "p")]
    rows += [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)] + [("t0", "t1"), ("t1", "t2"), ("t2", "r3")]
    rows += [("o1", "missing"), ("o2", "o1"), ("o3", "o2"), ("root2", None)]
    snapshot = [(k, p, f"name {k}", 4) for k, p in rows]
    df = spark.createDataFrame(snapshot, "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int")
    got = {r.OSM_ID: (list(r.path), r.end) for r in ancestry.ancestry(ancestry.chains(df)).collect()}
    assert got == walk(snapshot)
    names = {r.OSM_ID: r.full_name for r in ancestry.full_names(ancestry.chains(df)).collect()}
    assert names["c3"] == "name c0 / name c1 / name c2 / name c3"
