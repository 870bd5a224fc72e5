"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import (decontamination, embeddings, imatch, packing, pieces, quality, secrets, sharding,
                            simhash, suffixes, toxicity)
from tickerflow.llm.common import new_folder, table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies after a seeded shuffle of the corpus into eight shards."""
    shards = sharding.shuffle_into_shards(table(spark, data_dir, "documents"), new_folder(spark, "shards"))
    text = F.col("row.text")
    return shards.select(
        F.col("row.doc_id").alias("doc_id"), sharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document, with counts and a digest of those that follow fixed patterns."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding, how many others of its label are nearly equal, and its group."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"))


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return imatch.compare_edited(table(spark, data_dir, "documents"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it was kept from training."""
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents").select("doc_id", "text"),
                                     table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of the quality rules on every document, the label drawn from them, and the trained score."""
    scored = quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.drop("text")


def sample_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into sampled pieces and put together again."""
    encoded = pieces.encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"))
    return pieces.decode_pieces(encoded).select(
        "doc_id", F.floor(F.octet_length("pieces") / 4).alias("n_pieces"), F.crc32("pieces").alias("pieces_crc32"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    kept = suffixes.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return kept.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of ten words that a benchmark item has, and in which items."""
    found = decontamination.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
