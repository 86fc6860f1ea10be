"""Writers for the harmonized layouts and their metadata.

Partitioned writes size their files from a per-partition row count (a small
aggregate), so a partition holding a third of all students is written by many
tasks in parallel instead of one, and small partitions still get one file each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_KEYS = ("cycle", "country", "region")
DEFAULT_ROWS_PER_FILE = 1_000_000
#: Values that a task reads and sorts to write a file: rows of hundreds of columns make more files.
TASK_VALUES = 50_000_000
ZSTD_LEVEL = 10


def plain_numbers(df: DataFrame) -> dict[str, str]:
    """Writer options to store the fractional numbers of ``df`` without dictionaries. Scores and weights
    differ too much for these: hundreds of them, filled at the same time, cost time and save no space."""
    return {f"parquet.enable.dictionary#{name}": "false" for name, kind in df.dtypes if kind == "double"}


def _rows_per_file(df: DataFrame) -> int:
    return max(1, min(DEFAULT_ROWS_PER_FILE, TASK_VALUES // len(df.columns)))


def _spread_by_size(df: DataFrame, keys: Sequence[str], rows_per_file: int, salt_col: str | None, tasks: int | None = None) -> DataFrame:
    """Repartition by keys plus a salt whose range grows with the partition's size."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("int").alias("_files"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_p_{k}"))
        cond = c if cond is None else cond & c
    sized = df.join(F.broadcast(sizes), cond, "left")
    token = [salt_col] if salt_col else df.columns  # the same for a task that is run again
    salt = F.pmod(F.xxhash64(*token), F.greatest(F.col("_files"), F.lit(1)))
    by = [*keys, "_salt"] if tasks is None else [tasks, *keys, "_salt"]
    return sized.withColumn("_salt", salt).repartition(*by).drop("_salt", "_files", *[f"_p_{k}" for k in keys])


def deal_out(df: DataFrame, values_per_row: int, salt_col: str, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Rows in the tasks that write them with ``write_partitioned(..., dealt=True)``, before each is made
    into several rows of ``values_per_row`` in all. So what these rows repeat is not moved."""
    rows = max(1, TASK_VALUES // values_per_row)
    # Several folders can meet in a task, so there are more tasks than it takes if all were full.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * -(-df.count() // rows))
    return _spread_by_size(df, keys, rows, salt_col, tasks)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    *,
    rows_per_file: int | None = None,
    salt_col: str | None = "student_uid",
    mode: str = "overwrite",
    zstd_level: int = ZSTD_LEVEL,
    dealt: bool = False,
) -> None:
    """Hive-partitioned Parquet (one folder level per key), zstd at the given level. Rows that are
    ``dealt`` out already are written by the tasks that have them."""
    salt_col = salt_col if salt_col in df.columns else None
    spread = df if dealt else _spread_by_size(df, keys, rows_per_file or _rows_per_file(df), salt_col)
    (
        spread.sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(zstd_level))
        .options(**plain_numbers(df))
        .partitionBy(*keys)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS, *, zstd_level: int = ZSTD_LEVEL) -> None:
    """Replace only the partitions present in ``df``; every other partition is untouched."""
    (
        _spread_by_size(df, keys, _rows_per_file(df), None)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(zstd_level))
        .options(**plain_numbers(df))
        .partitionBy(*keys)
        .parquet(path)
    )


def partition_rows(spark: SparkSession, path: str, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Rows stored per partition of a partitioned dataset (partition values decoded)."""
    return spark.read.parquet(path).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def write_single_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """One CSV file with a header row and NA for NULL, rows sorted (NULL last)."""
    out = df
    if order:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .csv(path)
    )


def write_delta_encoded(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Parquet (format v2) whose chosen columns are written without dictionary.

    Without a dictionary the v2 writer stores strings as DELTA_BYTE_ARRAY and integers
    as DELTA_BINARY_PACKED, which suits sorted keys that repeat their prefixes.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd").option("parquet.writer.version", "v2")
    for c in columns:
        writer = writer.option(f"parquet.enable.dictionary#{c}", "false")
    writer.parquet(path)


def footer_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Encodings of every column chunk of the Parquet files under ``path`` (from footers).

    Footers are read through Hadoop's Parquet reader, so any cluster file system works;
    each footer crosses to Python once, as JSON.
    """
    import json

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    it = fs.listFiles(root, True)
    data = []
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().endswith(".parquet"):
            continue
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(p, conf))
        try:
            footer = json.loads(jvm.org.apache.parquet.hadoop.metadata.ParquetMetadata.toJSON(reader.getFooter()))
        finally:
            reader.close()
        for block in footer.get("blocks", []):
            for chunk in block.get("columns", []):
                data.append((p.toString(), ".".join(chunk["path"]), ",".join(sorted(chunk["encodings"]))))
    return spark.createDataFrame(data, "file string, column string, encodings string")


def storage_summary(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Files, bytes and rows per layout folder, from the scan's file metadata."""
    out = None
    for name, path in layouts.items():
        files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = files.groupBy("f", "s").agg(F.count(F.lit(1)).alias("n"))
        row = per_file.agg(
            F.count(F.lit(1)).alias("files"), F.sum("s").alias("bytes"), F.sum("n").alias("rows")
        ).select(F.lit(name).alias("layout"), "files", "bytes", "rows", (F.col("bytes") / F.col("rows")).alias("bytes_per_row"))
        out = row if out is None else out.unionByName(row)
    return out
