"""Sinks and table management on plain Parquet/CSV folders.

Tables live as Parquet folders.  Appends never rewrite existing files, and
an overwrite that would empty a table is skipped when the caller asks to
keep the previous contents.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep every value exactly: no trimming, NULL written as
# the \N marker so that '' (written as "") stays distinct from NULL,
# RFC 4180 quote doubling, line breaks inside quotes, microsecond UTC
# timestamps.  A text that is exactly \N reads back as NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


# Tables hold many texts, which this packs a third smaller than the default.
COMPRESSION = "zstd"

# A CSV file with line breaks inside quotes can't be split among tasks when it is read.
CSV_ROWS_PER_FILE = 200_000


def _file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as that store takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty one with ``schema`` when the folder is absent."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_overwrite(df: DataFrame, path: str, keep_when_empty: bool = False) -> bool:
    """Replace a table; with ``keep_when_empty`` an empty result leaves the old contents."""
    if keep_when_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return True


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append without a key check (callers anti-join first when keys matter)."""
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` when absent (its parent folders included)."""
    if _exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def truncate_table(spark: SparkSession, path: str) -> DataFrame:
    """Delete every row of a table in place, keeping its schema; returns the emptied table."""
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _marker_texts(df: DataFrame, written: bool) -> DataFrame:
    """Texts that read like the NULL marker get one more backslash when written, and lose it when read."""
    def changed(name: str):
        text = F.col(f"`{name}`")
        if written:
            return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text).alias(name)
        return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, 2, 1 << 30)).otherwise(text).alias(name)

    return df.select(*[changed(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", run_ts: dt.datetime | None = None) -> str:
    """CSV export with header: ``overwrite``, ``append``, or (with ``run_ts``) a new snapshot folder."""
    if run_ts is not None:
        return write_csv_snapshot(df, path, run_ts)
    _marker_texts(df, written=True).write.mode(mode).options(**CSV_OPTIONS) \
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)
    return path


def snapshot_path(folder: str, run_ts: dt.datetime) -> str:
    return os.path.join(folder, "run_ts=" + run_ts.strftime("%Y%m%dT%H%M%S%fZ"))


def write_csv_snapshot(df: DataFrame, folder: str, run_ts: dt.datetime) -> str:
    """Write a new time-stamped CSV snapshot folder; returns its path."""
    path = snapshot_path(folder, run_ts)
    _marker_texts(df, written=True).write.mode("errorifexists").options(**CSV_OPTIONS) \
        .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = True) -> DataFrame:
    """Read a CSV folder with the declared schema; a missing folder is empty or an error."""
    if not _exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(path)
    return _marker_texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), written=False)


# --- expected-result statements (DuckDB) stating what the jobs return ------------------------------
# A CSV snapshot read back equals the landed table; a truncated table is empty.
CSV_ROUND_TRIP_SQL = "SELECT * FROM news_raw"
TRUNCATE_QUOTES_SQL = "SELECT * FROM quote_polls WHERE false"
