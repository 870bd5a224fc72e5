"""Benchmark passages that occur in a corpus, by a prefix-filtered set join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.common import stored

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # before capitals are lowered


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay. Null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """The runs of digits, letters and characters beyond ASCII in ``text``."""
    return F.array_remove(F.split(lowered(text), GAP), "")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 3,
                            part_windows: int = 500_000) -> DataFrame:
    """Where items of ``benchmark`` (item_id, text) occur in ``docs`` (doc_id, text).

    Each run of ``window`` item words is sought; an item with fewer words is
    sought whole. A document that holds a window holds all of its shingles, so
    it is enough to look for one of them: shingles of ``shingle`` words are
    ordered by how often they occur in all of ``docs``, and each window is
    joined by its rarest. A pair counts only if the window fits between the
    document's first and last word at that place, and if its words are the
    same, one by one.

    The windows are sent to the documents, at most ``part_windows`` at a time
    (about 200 bytes each); a larger benchmark is sought in several parts, so
    the texts are never shuffled.

    Returns ``doc_id, n_words, n_hit, items`` for every row of ``docs``:
    ``n_hit`` words lie in an occurrence of a window, and ``items`` lists the
    ids of the items that the windows belong to, as sorted text. A null or
    empty text has no words; an item without words is found nowhere; an item
    without an id marks words but isn't listed; ids and rows that occur several
    times are judged one by one. Further columns of either table are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    windows = (items.where(F.size("words") > 0).select("item", "words", first.alias("first"))
               .select("item", F.slice("words", F.col("first"), window).alias("sought"))
               .groupBy("sought").agg(F.sort_array(F.collect_set("item")).alias("items")))
    windows = stored(windows.select(F.monotonically_increasing_id().alias("window"), "sought", "items"), "windows")

    texts = docs.select("doc_id", "text")
    chosen = stored(rarest_shingles(texts, windows, shingle, part_windows), "prefixes")
    parts = -(-chosen.count() // part_windows)
    found = [matches(texts, chosen.where(F.pmod("window", F.lit(parts)) == part), shingle) for part in range(parts)]
    counted = texts.select("doc_id", F.md5("text").alias("digest"),
                           F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    if not found:
        return counted.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("items"))
    hits = covered(reduce(DataFrame.unionAll, found)).withColumnRenamed("doc_id", "hit_id")
    same = counted["doc_id"].eqNullSafe(hits["hit_id"]) & (counted["digest"] == hits["hit_digest"])
    return counted.join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"))


def shingles(texts: DataFrame, words: int) -> DataFrame:
    """``texts`` with a row for each place ``at`` where ``words`` words begin, and their hash as ``token``.

    The array of all words stays beside each row only until the next shuffle:
    project it away before one.
    """
    split = texts.withColumn("words", words_of(F.col("text"))).drop("text")
    placed = split.select("*", F.posexplode("words").alias("at", "word"))
    rest = [F.get("words", F.col("at") + ahead) for ahead in range(1, words)]
    return placed.where(F.col("at") + words <= F.size("words")).withColumn("token", F.xxhash64("word", *rest))


def rarest_shingles(texts: DataFrame, windows: DataFrame, shingle: int, part: int) -> DataFrame:
    """``windows`` with the rarest of its shingles in ``texts``: its ``token``, its ``offset`` and its length ``n``.

    Windows with a shingle that no text holds are left out.
    """
    size = F.least(F.size("sought"), F.lit(shingle))
    place = F.explode(F.sequence(F.lit(0), F.size("sought") - F.col("n")))
    held = windows.select("*", size.alias("n")).select("*", place.alias("offset"))
    piece = F.slice("sought", F.col("offset") + 1, F.col("n"))
    token = F.xxhash64(*[F.get(piece, F.lit(k)) for k in range(shingle)])
    held = stored(held.withColumn("token", token), "shingles")

    counts = []
    for n in [row["n"] for row in held.select("n").distinct().collect()]:
        wanted = held.where(F.col("n") == n).select("token").distinct()
        parts = -(-wanted.count() // part)
        counts += [shingles(texts, n).select("token")
                   .join(F.broadcast(wanted.where(F.pmod("token", F.lit(parts)) == k)), "token")
                   .groupBy("token").agg(F.count(F.lit(1)).alias("times")).withColumn("n", F.lit(n))
                   for k in range(parts)]
    if not counts:
        return held
    counted = held.join(reduce(DataFrame.unionAll, counts), ["token", "n"], "left")
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "token", "n")).alias("rarest")
    return (windows.join(counted.groupBy("window").agg(rarest), "window").where("rarest.times > 0")
            .select("window", "sought", "items", "rarest.token", "rarest.offset", "rarest.n"))


def matches(texts: DataFrame, chosen: DataFrame, shingle: int) -> DataFrame:
    """Each place in ``texts`` where the words of a window stand: ``first`` to before ``end``."""
    keyed = texts.withColumn("hit_digest", F.md5("text"))
    first = F.col("at") - F.col("offset")
    end = first + F.size("sought")
    found = [shingles(keyed, n).join(F.broadcast(chosen.where(F.col("n") == n)), "token")
             .where((first >= 0) & (end <= F.size("words")))
             .where(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("sought")) == F.col("sought"))
             .select("doc_id", "hit_digest", first.alias("first"), end.alias("end"), "items")
             for n in range(1, shingle + 1) if not chosen.where(F.col("n") == n).isEmpty()]
    return reduce(DataFrame.unionAll, found)


def covered(found: DataFrame) -> DataFrame:
    """For each text with matches, how many of its words they cover and which items they come from."""
    text = ["doc_id", "hit_digest"]
    earlier = Window.partitionBy(text).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    listed = F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    return found.withColumn("fresh", fresh).groupBy(text).agg(F.sum("fresh").alias("n_hit"), listed)
