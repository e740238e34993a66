"""Undoing refreshes and catching up with late deliveries, on small hand-built histories."""

import datetime as dt

import pytest
from dimhistory.operators import scd2
from dimhistory.plans import corrections as c
from dimhistory.plans.ancestor_index import index_on, refresh_ancestor_index
from dimhistory.session import scratch_path
from dimhistory.sources.deliveries import FILE_COLUMNS, LINE_COLUMNS, Deliveries
from tests.compare import spark_rows
from tests.test_periods import HISTORY_DDL, OPEN

SNAPSHOT_DDL = "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int"
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 5)


def frame(spark, rows, ddl=HISTORY_DDL):
    return spark.createDataFrame(rows, ddl)


def deliveries(spark, *files):
    """Files as (id, day, hour of arrival after 2024-03-01, units of level 2); the other levels are header-only."""
    catalog, lines = [], []
    for number, day, hour, names in files:
        for level in (2, 3, 4, 5, 6, 8, 9):
            key = number * 10 + level
            catalog.append((key, day, level, f"admin_lev{level}.txt", dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour), ""))
            if level == 2:
                lines += [(key, unit, name, *[None] * (len(LINE_COLUMNS) - 3)) for unit, name in names.items()]
    return Deliveries(
        frame(spark, catalog, "delivery_id long, extract_date date, file_level int, file_name string, delivered_at timestamp, header string").select(*FILE_COLUMNS),
        frame(spark, lines, "delivery_id long, " + ", ".join(f"{n} string" for n in LINE_COLUMNS[1:])),
    )


FIRST, SECOND, THIRD = (1, D1, 0, {"a": "A", "b": "B"}), (2, D2, 24, {"a": "A"}), (3, D3, 96, {"a": "A2", "b": "B"})
LATE = (4, D2, 120, {"a": "A", "b": "B"})


def test_a_refused_merge_cannot_even_be_counted(spark):
    snapshot = frame(spark, [("a", None, "A", 2)], SNAPSHOT_DDL)
    inverted = frame(spark, [("a", None, "A", 2, D1, OPEN), ("b", None, "B", 2, D2, D1)])
    merged = scd2.merge(snapshot, inverted, D3)
    for read in (merged.count, merged.select("NAME", "VALID_FROM").collect):
        with pytest.raises(Exception, match="inverted interval for key b"):
            read()


def test_a_version_replaced_on_its_first_day_does_not_expire(spark):
    pairs = scd2.classify(frame(spark, [("a", None, "B", 2)], SNAPSHOT_DDL), frame(spark, [("a", None, "A", 2, D3, OPEN)]))
    assert scd2.expired(pairs, D3).collect() == []


def test_ancestor_index_goes_on_after_a_stop_and_keeps_what_is_stored(spark):
    def units(number, day, hour, parents):
        """A delivery whose units of level 4 name a unit of level 2, given as {unit: parent}."""
        made = deliveries(spark, (number, day, hour, {"a": "A", "b": "B"}))
        columns = [None] * (len(LINE_COLUMNS) - 3)
        lines = [(number * 10 + 4, unit, "x", parent, *columns[1:]) for unit, parent in parents.items()]
        return Deliveries(made.files, made.lines.union(frame(spark, lines, made.lines.schema)))

    first, second = units(1, D1, 0, {"c": "a", "d": "a", "e": "b"}), units(2, D2, 24, {"c": "a", "d": "b", "f": "b"})
    both = Deliveries(first.files.union(second.files), first.lines.union(second.lines))
    folder = scratch_path(spark, "test-index")
    assert {tuple(r) for r in index_on(refresh_ancestor_index(spark, first, folder), D1).collect()} == {("c", "a", 1), ("d", "a", 1), ("e", "b", 1)}
    files = set(refresh_ancestor_index(spark, first, folder).inputFiles())
    changes = refresh_ancestor_index(spark, both, folder)
    assert files < set(changes.inputFiles())
    assert {tuple(r)[1:] for r in changes.where("extract_date > '2024-03-01'").collect()} == {
        ("d", "a", 1, "remove"), ("d", "b", 1, "add"), ("e", "b", 1, "remove"), ("f", "b", 1, "add"),
    }
    assert {tuple(r) for r in index_on(changes, D2).collect()} == {("c", "a", 1), ("d", "b", 1), ("f", "b", 1)}
