"""Imputed rows, weights and school values of all students, stored so that they join in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import stats
from wavelake.plans import jobs
from wavelake.sinks import store

KEY = "student_uid"


def store_analysis_tables(wide: DataFrame, imputed: DataFrame, path: str, weighted: DataFrame | None = None) -> None:
    """Store ``imputed`` rows, the ``weights`` of ``wide`` and its ``schools`` values by student.
    ``weighted`` has the same students with all weights, if ``wide`` lacks some of these. A student
    who is twice in ``wide`` fails the job before anything is replaced."""
    twice = wide.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where("count > 1").first()
    if twice:
        raise ValueError(f"{KEY} {twice[KEY]} occurs {twice['count']} times")
    weighted = wide if weighted is None else weighted
    weights = weighted.select(KEY, *[c for c in weighted.columns if c.startswith("w_")])
    schools = stats.denormalize_levels(wide).drop("school_uid")
    own = [c for c in imputed.columns if not c.startswith("w_")]
    store.write_store({"imputed": imputed.select(own), "weights": weights, "schools": schools}, path, KEY)


def students_with_weights_and_schools(spark: SparkSession, path: str) -> DataFrame:
    """Each student and draw with all weights and school values, joined without a shuffle."""
    tables = store.open_store(spark, path)
    return tables["imputed"].join(tables["weights"].hint("merge"), KEY).join(tables["schools"].hint("merge"), KEY)


def analysis_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store what analyses of students combine, and read back their scores, status, weight and school."""
    s = jobs.survey(spark, folder)
    path = path or s.layout_path("analysis_store")
    # Scores are in the imputed rows, so only weights are read from the records.
    store_analysis_tables(s.students, s.keyed_imputed.drop("record_key"), path, weighted=s.measured_students(()))
    rows = students_with_weights_and_schools(spark, path)
    return rows.select(KEY, "i", "math", "escs", "w_math_student_final", "school_students", "school_mean_escs")
