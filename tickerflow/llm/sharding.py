"""Shuffled shards of a corpus by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 20_240_901,
                        bucket_bytes: int = 16 << 20) -> DataFrame:
    """Write all rows of ``docs`` in random order into ``shards`` shards under ``path``.

    Pass one scatters the rows into buckets of about ``bucket_bytes`` text
    bytes by a seeded hash of the row's position, so equal rows and equal keys
    spread like any others. Pass two draws a Fisher-Yates permutation of each
    bucket and writes it. The buckets, end to end, are one random order of the
    corpus; it is cut into runs whose row counts differ by one at most.

    ``docs`` must read the same rows in the same files each time (a stored
    table), because the buckets are counted before they are filled. The table
    written has ``shard``, ``slot`` (0, 1, ... within the shard) and ``row``,
    the input's row with all its columns. Null texts and repeated rows are rows
    like any others; an empty input gives an empty table; shards beyond the
    row count stay empty.
    """
    spark = docs.sparkSession
    text_bytes, rows = docs.agg(F.sum(text_size(F.col("text"))), F.count(F.lit(1))).first()
    buckets = max(1, -(-(text_bytes or 0) // bucket_bytes))
    draw = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    bucket = F.pmod(draw, F.lit(buckets)).cast("int")

    sizes = docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    permuted = (docs.select(F.struct(F.col("*")).alias("row"), draw.alias("draw"), bucket.alias("bucket"))
                .repartition(buckets, "bucket").sortWithinPartitions("bucket", "draw")
                .groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows")))
    placed = (permuted.join(starts, "bucket")
              .select("start", F.posexplode("rows").alias("at", "row"))
              .select((F.col("start") + F.col("at")).alias("place"), "row"))

    short, longer = divmod(rows, shards)
    in_longer = longer * (short + 1)
    place = F.col("place")
    first = place < in_longer
    rest = place - in_longer
    placed = placed.select(
        F.when(first, F.floor(place / (short + 1))).otherwise(longer + F.floor(rest / max(short, 1)))
        .cast("int").alias("shard"),
        F.when(first, place % (short + 1)).otherwise(rest % max(short, 1)).cast("long").alias("slot"),
        "row")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.select("slot", "row", "shard").schema).parquet(path)
