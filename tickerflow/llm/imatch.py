"""Document fingerprints after I-Match: hashes of a text's telling terms.

Terms that nearly every document has, and terms that few have, say little
about which texts are versions of each other. Only terms whose document
frequency lies in a band between them count. A text's distinct terms in the
band are sorted and hashed once for each of several random subsets of that
lexicon, so an edit spoils only those hashes whose subset holds a changed term.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.common import in_small_batches, making_room

# Shares of the lexicon that the subsets keep: first all of it, then ever smaller
# ones. The longer a text, the smaller the subsets that an edit may miss.
SUBSET_SHARES = np.array([1] + 7 * [1 / 8] + 8 * [1 / 32] + 8 * [1 / 128] + 8 * [1 / 512])
SUBSETS = len(SUBSET_SHARES)


def terms(text: str | None) -> list[str]:
    return (text or "").lower().split()


def term_lexicon(docs: DataFrame, least_share: float = 0.001, most_share: float = 0.2) -> list[str]:
    """All terms that between ``least_share`` and ``most_share`` of the documents hold, sorted.

    Terms are counted and chosen where they lie; only the lexicon itself comes
    to the driver. It holds at most the mean number of distinct terms in a
    document, divided by ``least_share``, however large the corpus.
    """
    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(set(terms(text)))
                if len(found) > 200_000:
                    yield pd.DataFrame({"term": list(found), "n": list(found.values())})
                    found = Counter()
        if found:
            yield pd.DataFrame({"term": list(found), "n": list(found.values())})

    rows = docs.count()
    counted = in_small_batches(docs).select("text").mapInPandas(count_terms, "term string, n long")
    chosen = (counted.groupBy("term").agg(F.sum("n").alias("n"))
              .where(F.col("n").between(least_share * rows, most_share * rows)).select("term"))
    return sorted(r["term"] for r in chosen.collect())


class Fingerprinter:
    """Hashes texts under one lexicon; a text without any of its terms is hashed by all that it has."""

    def __init__(self, lexicon: list[str], seed: int = 11) -> None:
        self.place = {term: i for i, term in enumerate(lexicon)}
        self.seed = seed
        self.member = self.subsets(np.array([xxhash.xxh64_intdigest(t, seed) for t in lexicon], np.uint64))

    def subsets(self, codes: np.ndarray) -> np.ndarray:
        """Which subsets each term is in, a column for each subset."""
        draws = np.random.default_rng(self.seed).integers(1, 1 << 62, SUBSETS, dtype=np.uint64) * np.uint64(2)
        mixed = (codes[:, None] ^ draws) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(11)) * 2.0 ** -53 < SUBSET_SHARES

    def hashes(self, text: str | None) -> np.ndarray:
        """One 32-bit hash for each subset; zero where the text has no term of it."""
        words = terms(text)
        places = np.unique(np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words)))
        places = places[places >= 0]
        if len(places):
            kept, member = places, self.member[places]
        else:
            kept = np.array(sorted({xxhash.xxh64_intdigest(w, self.seed) for w in words}), np.uint64)
            member = self.subsets(kept)
        out = np.zeros(SUBSETS, np.uint32)
        for i in np.flatnonzero(member.any(axis=0)) if len(kept) else ():
            out[i] = xxhash.xxh32_intdigest(kept[member[:, i]].tobytes(), int(i)) or 1
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets of which either text has terms; 1 if neither has any."""
    counted = ((a != 0) | (b != 0)).sum(axis=1)
    equal = ((a == b) & (a != 0)).sum(axis=1)
    return np.where(counted == 0, 1.0, equal / np.maximum(counted, 1))


def _hex(hashes: np.ndarray) -> list[str]:
    return [row.astype(">u4").tobytes().hex() for row in hashes]


def fingerprint_documents(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` with ``fingerprint``: 32 hashes of 8 hex digits. Null and empty texts have all zeros.

    A column ``fingerprint`` of ``docs`` is returned as ``fingerprint_given``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        printer = Fingerprinter(shared.value)
        for texts in batches:
            yield pd.Series(_hex(np.array([printer.hashes(t) for t in texts]).reshape(-1, SUBSETS)), dtype=object)

    return making_room(docs, "fingerprint").withColumn("fingerprint", printed("text"))


def with_next_document(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, text`` dealt into ranges of doc_id, each sorted downwards and followed by the next range's first.

    ``follower`` marks the row that only serves as the last document's next one;
    after the last range comes the first document of all.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max(1, ((high or 0) - (low or 0)) // ranges + 1)
    rows = docs.select(F.floor((F.col("doc_id") - (low or 0)) / width).cast("int").alias("range"), "doc_id", "text")
    tops = rows.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    upwards = Window.orderBy("range")
    lowest = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = tops.select("doc_id", F.coalesce(F.lead("range").over(upwards), F.min("range").over(lowest)).alias("range"))
    followers = (docs.select("doc_id", "text").join(F.broadcast(after), "doc_id").dropDuplicates(["range"])
                 .select("range", "doc_id", "text", F.lit(True).alias("follower")))
    return (rows.withColumn("follower", F.lit(False)).unionByName(followers).repartition(ranges, "range")
            .sortWithinPartitions("range", "follower", F.desc("doc_id")))


def compare_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """How fingerprints bear a heavy edit: one row for each row of ``docs``.

    The edited text is the text with its second half replaced by as much of the
    beginning of the next document, by descending doc_id. ``near_edited`` and
    ``near_next`` are the likeness of a fingerprint to that of the edited text
    and of the next document. Null texts count as empty.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:  # the shuffle below moves all texts
        return texts.map(lambda text: zstandard.compress((text or "").encode("utf-8", "surrogatepass"), 3), na_action=None)

    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(term_lexicon(docs))
    if ranges is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(1, -(-size // (16 << 20)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        printer, last = Fingerprinter(lexicon.value), None
        for batch in batches:
            batch["text"] = [zstandard.decompress(t).decode("utf-8", "surrogatepass") for t in batch["text"]]
            batch["hashes"] = [printer.hashes(t) for t in batch["text"]]
            frame = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = frame.iloc[-1:]
            rows, after = frame.iloc[:-1], frame.iloc[1:]
            real = ~rows["follower"].to_numpy()
            rows, after = rows[real], after[real]
            if rows.empty:
                continue
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(rows["text"], after["text"])]
            own, next_ones = np.stack(rows["hashes"]), np.stack(after["hashes"])
            changed = np.stack([printer.hashes(t) for t in edited])
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n_chars": [len(t) for t in rows["text"]],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": _hex(own), "edited_fingerprint": _hex(changed),
                "near_edited": likeness(own, changed), "near_next": likeness(own, next_ones)})

    return with_next_document(docs.select("doc_id", packed("text").alias("text")), ranges).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
