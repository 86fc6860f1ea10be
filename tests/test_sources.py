"""Sources that change: deliveries replace each other whatever the order of arrival, and a survey
whose files were replaced is read anew."""

from __future__ import annotations

import random

from wavelake.plans.layouts import Survey, scratch_path
from wavelake.sources.tables import read_table
from wavelake.sources.waves import record_digest_sql
from wavelake.streaming.deliveries import land_deliveries, land_files, versioned_records


def _expected(rows):
    latest = {}
    for r in rows:
        latest[r.shipment] = max(latest.get(r.shipment, 0), r.version)
    out = {}
    for r in set(rows):
        kept = out.setdefault(r.cycle, [0, set(), 0])
        if r.version == latest[r.shipment]:
            kept[0] += 1
            kept[1].add(r.shipment)
        else:
            kept[2] += 1
    return {cycle: (n, len(shipments), old) for cycle, (n, shipments, old) in out.items()}


def test_records_that_count_by_cycle(spark, small):
    got = {r.cycle: (r.rows, r.shipments, r.replaced) for r in land_deliveries(spark, small).collect()}
    assert got == _expected(read_table(spark, small, "deliveries").collect())


def test_files_in_any_order_sent_twice_and_over_a_restart(spark, small):
    records = read_table(spark, small, "deliveries")
    files = [r.file for r in records.select("file").distinct().collect()]
    random.Random(2).shuffle(files)
    work = scratch_path(spark, "landing-test")
    for some in (files[: len(files) // 2], files[len(files) // 2 :], files[:3]):
        records.where(records.file.isin(some)).write.mode("append").parquet(f"{work}/incoming")
        land_files(spark, f"{work}/incoming", f"{work}/arrived", f"{work}/progress").awaitTermination()
    landed = versioned_records(spark.read.parquet(f"{work}/arrived").drop("batch"))
    assert landed.where("counts").drop("counts").exceptAll(versioned_records(records).where("counts").drop("counts")).count() == 0
    assert landed.count() == records.distinct().count()


def test_changed_source_is_read_anew(spark, tmp_path):
    # Made-up memberships.
    schema = "country_iso string, organization string, since int, until int"
    write = lambda rows: spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/memberships.parquet")
    write([("ARB", "League", 1990, None)])
    first = Survey.open(spark, str(tmp_path))
    assert Survey.open(spark, str(tmp_path)) is first
    write([("ARB", "League", 1990, None), ("BEL", "League of towns", 1995, 2001)])
    assert Survey.open(spark, str(tmp_path)).fingerprint != first.fingerprint


def test_records_have_the_same_digest_only_if_all_values_are_equal(spark):
    # Made-up records; the sign of a zero makes no difference.
    rows = [("a", None, 0.0, 1.0), ("a", None, -0.0, 1.0), (None, "a", 0.0, 1.0), ("a", None, None, 1.0), ("a", "", 0.0, 1.0), ("a", None, 1.0, 0.0)]
    records = spark.createDataFrame(rows, "school string, student string, score double, weight double")
    first, repeated, *others = [r.digest for r in records.selectExpr(f"{record_digest_sql(records)} AS digest").collect()]
    assert first == repeated and len({first, *others}) == 5
