"""Tables stored by the same key, so that they can be joined without moving rows.

Each table has the same number of buckets, and a key is in the same bucket of every table. Joins
on the key read matching buckets side by side. A store is a folder of published versions;
``open_store`` makes the tables of the newest one known to a session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wavelake.sinks.staged import MARKER, _folder, new_version, newest_version

#: Rows of the largest table in a bucket: some 200 MB at a hundred columns.
BUCKET_ROWS = 500_000


def _bucketed(spark: SparkSession, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """A stored table with its buckets, which only the session's catalogue can tell Spark."""
    name = f"store_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return _forgotten(spark, name)


def _forgotten(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name`` after its entry in the catalogue is gone; its files stay, as they lie in a folder of ours."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def write_store(tables: dict[str, DataFrame], path: str, key: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Store ``tables`` below ``path`` in place of those of an earlier run. Rows without a ``key`` are left out."""
    spark = next(iter(tables.values())).sparkSession
    tables = {name: df.where(f"{key} IS NOT NULL") for name, df in tables.items()}
    buckets = max(1, -(-max(df.count() for df in tables.values()) // bucket_rows))
    version = new_version(path)
    for name, df in tables.items():
        table = f"store_{uuid.uuid4().hex}"
        # Dealt out as the buckets are, so each task writes the one file of its bucket.
        df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", f"{version}/{name}").saveAsTable(table)
        _forgotten(spark, table)
    layout = [(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), key, buckets) for name, df in tables.items()]
    spark.createDataFrame(layout, "name string, columns string, key string, buckets int").coalesce(1).write.parquet(f"{version}/layout")
    files, marker = _folder(spark, f"{version}/{MARKER}")
    files.create(marker, False).close()


def open_store(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables stored last. Join them on their key with the hint ``merge``, and no rows move."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is stored in {path}")
    layout = spark.read.parquet(f"{version}/layout").collect()
    return {t.name: _bucketed(spark, f"{version}/{t.name}", t.columns, t.key, t.buckets) for t in layout}
