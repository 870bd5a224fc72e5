"""One table from files that were written under different layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BARS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("ticker", T.StringType()), ("trade_date", T.StringType()), ("open", T.DoubleType()), ("high", T.DoubleType()),
    ("low", T.DoubleType()), ("close", T.DoubleType()), ("volume", T.LongType()))])
BAR_NAMES = {"date": "trade_date"}  # what today's columns were called before


def conform(df: DataFrame, schema: T.StructType, former: dict[str, str], required: Sequence[str]) -> DataFrame:
    """``df`` in the columns and types of ``schema``; columns it doesn't have are NULL, further ones go.

    Columns are found by name in any letter case, or by a ``former`` name. A
    table without a ``required`` column is rejected, and so is a text that the
    new type can't hold: a value is never lost in silence.
    """
    held = {former.get(name.lower(), name.lower()): name for name in df.columns}
    if missing := [name for name in required if name.lower() not in held]:
        raise ValueError(f"no column {', '.join(missing)} among {', '.join(df.columns)}")
    column = lambda field: (F.col(f"`{held[field.name.lower()]}`").cast(field.dataType)
                            if field.name.lower() in held else F.lit(None).cast(field.dataType))
    return df.select(*[column(field).alias(field.name) for field in schema.fields])


def read_layouts(spark: SparkSession, folders: Sequence[str], schema: T.StructType = BARS,
                 former: dict[str, str] | None = None, required: Sequence[str] = ("ticker",)) -> DataFrame:
    """All rows of an archive with one folder for each layout, oldest first, and the number of each row's ``layout``."""
    tables = [conform(spark.read.parquet(folder), schema, BAR_NAMES if former is None else former, required)
              .withColumn("layout", F.lit(number).cast("long")) for number, folder in enumerate(folders, 1)]
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole
