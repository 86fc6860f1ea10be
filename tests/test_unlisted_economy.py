"""Students of an economy that no lookup sheet lists: they have no student_uid, but keep
their indices, weight shares and imputed rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators import occupation
from wavelake.plans import jobs


def test_index_is_matched_without_a_student_uid(spark):
    # Made-up students and re-issued indices.
    students = spark.createDataFrame(
        [(None, 2012, 5, "ZZZ", "0000123", "0000456", 40.0, 0.5), ("a/b", 2012, 5, "AAA", "0000123", "0000456", 9997.0, 0.5), (None, 2000, 1, "ZZZ", "00007", "00008", 50.0, None)],
        "student_uid string, cycle int, nth_cycle int, economy_iso string, school_oid string, student_oid string, hisei double, escs double",
    )
    trend = spark.createDataFrame(
        [(5, "ZZZ", "123", "456", 1.5, 61.0, 0.0), (5, "ZZZ", "123", "456", 1.5, 61.0, 0.0), (5, "AAA", "123", "456", 1.0, 1.0, 0.0), (5, "AAA", "123", "456", 2.0, 1.0, 0.0), (1, "ZZZ", "7", "8", 0.25, 1.0, 0.0)],
        "nth_cycle int, cnt string, schoolid string, studentid string, escs_trend double, hisei_trend double, homepos_trend double",
    )
    got = {(r.cycle, r.economy_iso): (r.highest_isei, r.escs) for r in occupation.merge_backports(students, trend).collect()}
    assert got == {(2012, "ZZZ"): (61.0, 1.5), (2012, "AAA"): (None, None), (2000, "ZZZ"): (50.0 + presets.HISEI_OFFSET, 0.25 + presets.ESCS_OFFSET)}


@pytest.fixture(scope="module")
def unlisted(spark, small, tmp_path_factory):
    """The small survey, with one economy of 2012 under a code that is made up for the test."""
    folder = str(tmp_path_factory.mktemp("survey"))
    for name in os.listdir(small):
        if name not in ("wave_records.parquet", "index_trend.parquet") and name.endswith(".parquet"):
            (shutil.copytree if os.path.isdir(f"{small}/{name}") else shutil.copyfile)(f"{small}/{name}", f"{folder}/{name}")
    s = jobs.survey(spark, small)
    code = s.wide.where("cycle = 2012 AND escs IS NOT NULL").agg(F.min("economy_iso")).first()[0]
    renamed = lambda c, when: F.when((F.col(c) == code) & when, "ZZZ").otherwise(F.col(c)).alias(c)
    waves = spark.read.parquet(f"{small}/wave_records.parquet")
    waves.withColumn("cnt", renamed("cnt", F.col("cycle") == 2012)).coalesce(1).write.parquet(f"{folder}/wave_records.parquet")
    trend = spark.read.parquet(f"{small}/index_trend.parquet")
    trend.withColumn("cnt", renamed("cnt", F.col("nth_cycle") == 5)).coalesce(1).write.parquet(f"{folder}/index_trend.parquet")
    return folder, code


def test_unlisted_students_keep_their_values_in_every_layout(spark, small, unlisted):
    folder, code = unlisted
    before, after = jobs.survey(spark, small), jobs.survey(spark, folder)
    listed = before.wide.where((F.col("cycle") == 2012) & (F.col("economy_iso") == code))
    without = after.wide.where("student_uid IS NULL")
    values = lambda df: sorted(map(tuple, df.select("school_oid", "student_oid", F.coalesce("escs", F.lit(-99.0)), F.coalesce("highest_isei", F.lit(-99.0))).collect()))
    assert values(without) == values(listed) and listed.count() > 0
    assert without.where("f_literacy IS NULL AND w_literacy_student_final IS NOT NULL").count() == 0
    assert without.agg(F.max("f_literacy")).first()[0] == 1.0
    assert after.imputed.where("student_uid IS NULL").count() == 5 * listed.count()
    assert after.imputed.count() == before.long.count()
