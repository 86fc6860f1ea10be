"""Tables stored by student: joined in place, replaced as a whole, safe from repeated students."""

from __future__ import annotations

import contextlib
import io

import pytest

from wavelake.plans import analysis_store
from wavelake.sinks import store


def _tables(spark, shift=0.0):
    # Made-up students; one has no id.
    wide = [(f"s{k}" if k else None, f"school{k % 3}", float(k) + shift, 50.0, 1.0 + k) for k in range(40)]
    imputed = [(w[0], i, w[2] + i) for w in wide for i in (1, 2)]
    return spark.createDataFrame(wide, "student_uid string, school_uid string, escs double, highest_isei double, w_math_student_final double"), spark.createDataFrame(imputed, "student_uid string, i int, math double")


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_stored_tables_join_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store.write_store, "__defaults__", (20,))
    path = str(tmp_path / "store")
    for shift in (0.0, 100.0):  # the second run replaces the first
        analysis_store.store_analysis_tables(*_tables(spark, shift), path)
    rows = analysis_store.students_with_weights_and_schools(spark, path)
    plan = _plan(rows)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    got = {(r.student_uid, r.i): (r.math, r.w_math_student_final, r.school_students) for r in rows.collect()}
    assert got == {(f"s{k}", i): (k + 100.0 + i, 1.0 + k, 14 if k % 3 == 0 else 13) for k in range(1, 40) for i in (1, 2)}


def test_a_repeated_student_replaces_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    wide, imputed = _tables(spark)
    analysis_store.store_analysis_tables(wide, imputed, path)
    with pytest.raises(ValueError, match="occurs 2 times"):
        analysis_store.store_analysis_tables(wide.union(wide.where("student_uid = 's5'")), imputed, path)
    assert analysis_store.students_with_weights_and_schools(spark, path).count() == 78
