"""Changes between versions of a shipment, on made-up deliveries."""

from __future__ import annotations

import random

from wavelake.operators.versions import version_changes

COLUMNS = "shipment long, version int, file int, line int, cycle int, cnt string, schoolid string, stidstd string, hisei double, escs double"


def test_changes_between_versions(spark):
    record = lambda version, line, student, hisei, escs=None, file=1: (7, version, file, line, 2015, "AAA", "01", student, hisei, escs)
    first = [record(1, 1, "a", 50.0), record(1, 2, "b", 60.0), record(1, 3, "c", None), record(1, 4, "d", 1.0), record(1, 5, "d", 2.0), record(1, 6, "e", 3.0)]
    # Version 2 never arrived. In 4, a is corrected, b gone, c and d are the same, e is there twice, f is new.
    later = [record(4, 1, "a", 50.0, 0.1), record(4, 2, "c", None), record(4, 3, "d", 2.0), record(4, 4, "d", 1.0), record(4, 5, "e", 3.0), record(4, 6, "e", 3.0), record(4, 7, "f", 1.0)]
    last = [record(5, 1, "f", 1.0, file=9)]
    rows = last + first + later + first + later[:3]
    random.Random(1).shuffle(rows)
    got = version_changes(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got)) == [(7, 4, 1, 1, 1, 2, 2), (7, 5, 4, 0, 4, 0, 1)]


def test_single_versions_and_empty_tables_have_no_changes(spark):
    one = spark.createDataFrame([(1, 3, 1, 1, 2015, "AAA", "01", "a", 1.0, 1.0)], COLUMNS)
    assert version_changes(one).count() == 0 and version_changes(one.limit(0)).count() == 0
