"""Prepares a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import packing, secrets, simhash, suffixes, toxicity
from tickerflow.llm.common import stored, table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` to match where there is such a column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with any toxic window go."""
    scored = toxicity.score_toxicity(docs, table(spark, data_dir, "labels"))
    return scored.where(F.col("toxicity") < toxicity.CUT).drop("toxicity").toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id stays; rows without one all stay."""
    known = docs.where("doc_id is not null")
    first = (simhash.near_duplicates(known).where("doc_id = component_id")
             .groupBy("component").agg(F.min("doc_id").alias("doc_id"), F.min("fingerprint").alias("fingerprint")))
    # Unlike texts may share a doc_id, so a row is known by its fingerprint as well.
    rows = simhash.fingerprints(known.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    chosen = (rows.drop("text").join(first, ["doc_id", "fingerprint"], "left_semi")
              .dropDuplicates(["doc_id", "fingerprint"]).select("row.*"))
    return chosen.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 50 bytes or more that an earlier document has are cut out; every document stays."""
    kept = suffixes.remove_repeats(docs, as_text=True)
    return _with_text(kept, F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))) \
        .drop("kept", "removed").toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials in texts are replaced by a mask; every document stays."""
    return _with_text(secrets.redact_secrets(docs), F.col("text")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to shared storage and read by the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
