"""Materialized layouts of a survey: identified records, wide, long and imputed.

The harmonization is a long plan; every description, reshape and estimate reads its
result. So each layout is written once as Parquet under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and read back: later jobs plan against
a pruned, pushed-down scan, and lineage is cut, so a lost executor re-reads files
instead of re-running the harmonization. A layout's folder name is a fingerprint of
the source files (path, size, modification time) and of this library's code, so a
changed input or a new version never reads a stale layout.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wavelake.sources.tables import LOOKUP_SCHEMAS, Lookups, table_path

SOURCE_TABLES = ("wave_2000", "wave_records", "index_trend", *LOOKUP_SCHEMAS)


def _code_version() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for dirpath, dirnames, filenames in sorted(os.walk(root)):
        dirnames.sort()
        for name in sorted(filenames):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(dirpath, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_status(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return "absent"
    total, latest = 0, 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        total += st.getLen()
        latest = max(latest, st.getModificationTime())
    return f"{total}:{latest}"


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialized layouts: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/") + "/wavelake"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared work root, for outputs of one run."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


_OPEN: dict[tuple[str, str], Survey] = {}


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None] | None = None,
) -> DataFrame:
    """Write ``build()`` to ``path`` once (atomically by rename) and read it back.

    ``write`` replaces the default writer (zstd Parquet). That one makes no folders by column, as
    each task would have to sort its rows for them, and rows of hundreds of columns then spill.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
        if write is not None:
            write(build(), tmp)
        else:
            from wavelake.sinks import writers

            built = build()
            built.write.mode("overwrite").option("compression", "zstd").options(**writers.plain_numbers(built)).parquet(tmp)
        fs, src = _fs(spark, tmp)
        _, dst = _fs(spark, path)
        if not fs.exists(dst):
            fs.mkdirs(dst.getParent())
            if not fs.rename(src, dst):
                raise RuntimeError(f"could not move {tmp} to {path}")
        else:
            fs.delete(src, True)
    return spark.read.parquet(path)


class Survey:
    """One survey source folder and its layouts, built on first use and then reused.

    ``records``: every raw record (repeats kept) with harmonized identifiers.
    ``students``: one row per student without scores and replicate weights.
    ``wide``: one row per student with all harmonized columns.
    ``long``: one row per student and plausible-value draw.
    ``imputed``: the long layout with gaps filled per cycle and area.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Survey:
        """The survey in ``folder``; the one opened before, as long as its source files are the same."""
        survey, key = cls(spark, folder), (spark.sparkContext.applicationId, folder)
        if key not in _OPEN or _OPEN[key].fingerprint != survey.fingerprint:
            _OPEN[key] = survey
        return _OPEN[key]

    @cached_property
    def fingerprint(self) -> str:
        h = hashlib.sha1(CODE_VERSION.encode())
        h.update(self.folder.encode())
        for name in SOURCE_TABLES:
            h.update(f"{name}={file_status(self.spark, table_path(self.folder, name))}".encode())
        return h.hexdigest()[:16]

    def layout_path(self, name: str) -> str:
        return f"{work_root(self.spark)}/{self.fingerprint}/{name}"

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        from wavelake.sources.tables import read_table

        return read_table(self.spark, self.folder, name)

    @cached_property
    def records(self) -> DataFrame:
        from wavelake.plans import harmonize

        return materialize(self.spark, self.layout_path("records"), lambda: harmonize.identified_records(self.spark, self.folder, self.lookups))

    @cached_property
    def students(self) -> DataFrame:
        """The students of the wide layout without scores and replicate weights, nine tenths of its columns,
        and with the place of each one's record, where these are."""
        from wavelake.plans import harmonize

        def build() -> DataFrame:
            base = harmonize.one_per_student(self.records)
            students = harmonize.harmonize_students(self.spark, self.folder, self.lookups, base=base)
            return students.select("record_key", "delivered", *harmonize.LOCATOR, *harmonize.student_columns())

        return materialize(self.spark, self.layout_path("students"), build)

    def measured_students(self, scales) -> DataFrame:
        """``students`` with their scores on some scales and all replicate weights, read from the records.
        For jobs that need few of the wide layout's columns, and so need not store all of them first."""
        from wavelake.plans import harmonize

        chosen = [s for s in harmonize.scale_rows(self.lookups) if s["scale"] in scales]
        return harmonize.with_measures(self.spark, self.folder, self.students, chosen).drop(*harmonize.LOCATOR)

    @cached_property
    def noted_wide(self) -> DataFrame:
        """The wide layout with ``record_key``, which also students without a ``student_uid`` have, and
        with ``delivered``, which tells whose original values were there."""
        from wavelake.plans import harmonize

        wide = materialize(self.spark, self.layout_path("wide"), lambda: harmonize.attach_measures(self.spark, self.folder, self.lookups, self.students))
        return wide.select("record_key", "delivered", *harmonize.wide_columns(self.lookups))

    @cached_property
    def keyed_wide(self) -> DataFrame:
        return self.noted_wide.drop("delivered")

    @cached_property
    def wide(self) -> DataFrame:
        return self.keyed_wide.drop("record_key")

    @cached_property
    def long(self) -> DataFrame:
        from wavelake.operators import reshape

        return reshape.pivot_plausible_values(self.wide, self.scales)

    def long_of(self, scales, columns) -> DataFrame:
        """The long layout restricted to some scales and other columns.

        The generator that pivots draws cannot be pruned by the optimizer, so jobs that
        need a few scales pivot only those; the scan then reads only their columns.
        """
        from wavelake.operators import reshape

        pv = [f"pv{k}{sc}" for sc in scales for k in range(1, 11)]
        keep = [c for c in columns if c not in scales and c != "i"]
        return reshape.pivot_plausible_values(self.keyed_wide.select(*dict.fromkeys(["cycle", *keep, *pv])), list(scales))

    @cached_property
    def stored_long(self) -> DataFrame:
        """The long layout written to disk."""
        return materialize(self.spark, self.layout_path("long"), lambda: self.long)

    @cached_property
    def published_wide(self) -> DataFrame:
        """The wide layout as published: folders per cycle, country and region, zstd level 10."""
        from wavelake.sinks import writers

        return materialize(self.spark, self.layout_path("wide_published"), lambda: self.wide, write=writers.write_partitioned)

    @cached_property
    def scales(self) -> list[str]:
        from wavelake.plans import harmonize

        return [s["scale"] for s in harmonize.scale_rows(self.lookups)]

    @cached_property
    def coverage(self) -> DataFrame:
        from wavelake.operators import coverage
        from wavelake.plans import harmonize

        return materialize(self.spark, self.layout_path("coverage"), lambda: coverage.coverage(self.students.select(*harmonize.student_columns())))

    @cached_property
    def keyed_imputed(self) -> DataFrame:
        """The imputed layout with ``record_key`` and without replicate weights. These are the same in
        all draws of a student and most of the layout's columns, so only what needs them joins them."""
        from wavelake.plans import imputation

        return materialize(self.spark, self.layout_path("imputed_draws"), lambda: imputation.imputed_layout(self))

    @cached_property
    def imputed(self) -> DataFrame:
        from wavelake.plans import imputation

        return imputation.with_replicate_weights(self.keyed_imputed, self.keyed_wide).drop("record_key")

    @cached_property
    def stored_imputed(self) -> DataFrame:
        """The whole imputed layout written to disk."""
        return materialize(self.spark, self.layout_path("imputed"), lambda: self.imputed)

    @cached_property
    def impute_status(self) -> DataFrame:
        from wavelake.plans import imputation

        return imputation.status_layout(self)

    _FOLDERS = {"stored_long": "long", "stored_imputed": "imputed", "published_wide": "wide_published"}

    def built_path(self, name: str) -> str:
        """Folder of a layout, building it first when needed."""
        getattr(self, name)
        return self.layout_path(self._FOLDERS.get(name, name))
