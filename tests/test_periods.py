"""As-of lookups, chains over time and totals along them, against day-by-day statements in Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from dimhistory.operators import ancestry_history
from dimhistory.operators.ancestry_history import path_periods, totals_by_unit
from dimhistory.operators.periods import attach_versions
from dimhistory.plans import ancestry_reports as ar
from tests.compare import assert_same

HISTORY_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, VALID_FROM date, VALID_TO date"
START, DAYS, OPEN = dt.date(2024, 1, 1), 12, dt.date(9999, 12, 31)
CALENDAR = [START + dt.timedelta(days=i) for i in range(DAYS)]


def random_history(seed, worlds=40):
    """Small separate hierarchies with overlapping, repeated, inverted and unreadable versions, and cycles."""
    pick = random.Random(seed)
    rows = []
    for world in range(worlds):
        units = [f"{world}-{i}" for i in range(pick.randint(1, 6))]
        for unit in units:
            for _ in range(pick.randint(0, 4)):
                begin = pick.choice(CALENDAR)
                end = pick.choice([OPEN, begin + dt.timedelta(days=pick.randint(-1, 6)), None])
                parent = pick.choice([None, *units, f"{world}-elsewhere"])
                rows += [(unit, parent, pick.choice([None, "a", "b"]), pick.randint(2, 9), pick.choice([begin, begin, begin, None]), end)] * pick.choice([1, 1, 2])
    return [*rows, (None, "0-0", "x", 2, START, OPEN)]


def dictionary(history, day):
    """unit -> version valid on the day."""
    lowest = lambda v: (v is not None, v)
    best = {}
    for unit, parent, name, level, begin, end in history:
        if unit is not None and begin and end and begin <= day <= end:
            rank = (begin, end, lowest(name), lowest(parent), lowest(level))
            if unit not in best or rank > best[unit][0]:
                best[unit] = (rank, (name, parent, level, begin))
    return {unit: version for unit, (_, version) in best.items()}


def chain(versions, unit):
    path, above = [], versions[unit][1]
    while above in versions and above != unit and above not in path:
        path.append(above)
        above = versions[above][1]
    return path


@pytest.fixture(scope="module")
def world(spark):
    history = random_history(7)
    return history, spark.createDataFrame(history, HISTORY_DDL)


def events(history, seed=3):
    pick = random.Random(seed)
    units = sorted({r[0] for r in history if r[0]}) + ["nowhere", None]
    return [(i, pick.choice(units), pick.choice([*CALENDAR, None]), pick.choice([None, 1.0, 2.5])) for i in range(1500)]


def test_every_row_gets_the_version_of_its_day(spark, world):
    history, stored = world
    rows = events(history)
    found = attach_versions(spark.createDataFrame(rows + rows[:9], "id int, OSM_ID string, day date, value double"), stored, "day")
    by_day, known = {day: dictionary(history, day) for day in CALENDAR}, {r[0] for r in history if r[0]}
    want = Counter()
    for i, unit, day, value in rows + rows[:9]:
        version = by_day[day].get(unit) if day else None
        status = "valid" if version else "no_version" if unit in known else "unknown"
        want[(i, unit, day, value, *(version or (None,) * 4), status)] += 1
    assert Counter(tuple(r) for r in found.collect()) == want


def test_paths_hold_on_each_day_and_cannot_be_longer(world):
    history, stored = world
    got = defaultdict(dict)
    periods = [tuple(r) for r in path_periods(stored).collect()]
    for unit, begin, end, path in periods:
        for day in CALENDAR:
            if begin <= day <= end:
                assert unit not in got[day], "two periods share a day"
                got[day][unit] = path
    for day in CALENDAR:
        versions = dictionary(history, day)
        assert got[day] == {unit: chain(versions, unit) for unit in versions}
    starts = {(unit, begin): path for unit, begin, _, path in periods}
    for unit, _, end, path in periods:
        assert end == OPEN or starts.get((unit, end + dt.timedelta(days=1))) != path


def test_totals_follow_the_hierarchy_of_each_day(spark, world):
    history, stored = world
    rows = events(history)
    own, total, values = Counter(), Counter(), defaultdict(list)
    for _, unit, day, value in rows:
        versions = dictionary(history, day) if day else {}
        units = [unit, *chain(versions, unit)] if unit in versions else [None]
        own[units[0]] += 1
        for u in units:
            total[u] += 1
            values[u] += [value] if value is not None else []
    result = totals_by_unit(spark.createDataFrame(rows, "id int, OSM_ID string, day date, value double"), path_periods(stored), "day", "value")
    assert {r[0]: tuple(r[1:]) for r in result.collect()} == {u: (own[u], total[u], sum(values[u]) if values[u] else None) for u in total}


def test_empty_tables(spark, world):
    none, rows = spark.createDataFrame([], HISTORY_DDL), spark.createDataFrame([(1, "a", START, 1.0)], "id int, OSM_ID string, day date, value double")
    assert [r.status for r in attach_versions(rows, none, "day").collect()] == ["unknown"]
    assert path_periods(none).collect() == []
    assert [tuple(r) for r in totals_by_unit(rows, path_periods(none), "day", "value").collect()] == [(None, 1, 1, 1.0)]
    assert attach_versions(rows.limit(0), world[1], "day").collect() == []


def test_a_unit_named_by_most_rows_is_split(spark):
    """Adaptive execution deals the rows of one unit to several tasks once they fill more than a partition should."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, numPartitions=8).selectExpr("if(id % 3 > 0, 'hot', cast(id AS string)) AS OSM_ID", "DATE '2024-01-05' AS day", "uuid() AS note")
        history = spark.createDataFrame([("hot", None, "x", 2, START, OPEN)], HISTORY_DDL)
        found = attach_versions(rows, history, "day")
        assert sum(r.status == "valid" for r in found.collect()) == 133_333
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("query,sql", [
    (ar.ancestry_history, ar.ANCESTRY_HISTORY_SQL),
    (ar.ancestry_changes, ar.ANCESTRY_CHANGES_SQL),
    (ar.lost_ancestors, ar.LOST_ANCESTORS_SQL),
    (ar.ancestor_index_refresh, ar.ANCESTOR_INDEX_REFRESH_SQL),
    (ar.country_skew_profile, ar.COUNTRY_SKEW_PROFILE_SQL),
], ids=lambda q: getattr(q, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder, query, sql):
    assert_same(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_a_large_history_gets_more_tasks(spark, monkeypatch):
    rows = [(f"{i}", f"{i // 3}" if i else None, None, 2, dt.date(2024, 1, 1), dt.date(9999, 12, 31)) for i in range(90)]
    history = spark.createDataFrame(rows, "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, VALID_FROM date, VALID_TO date")
    few = path_periods(history).collect()
    monkeypatch.setattr(ancestry_history, "TASK_ROWS", 5)
    many = path_periods(history)
    assert many.rdd.getNumPartitions() == 18
    assert sorted(many.collect()) == sorted(few) and len(few) == 90
