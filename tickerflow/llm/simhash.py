"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import in_small_batches, making_room, stored, unite, whole_groups
from tickerflow.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; zero without words.

    A-Z count as a-z; ASCII white space separates words; a text of fewer words
    is one shingle. A bit is set if it is set in over half the shingle hashes.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist())], "<u8")
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of each whole text; an earlier one becomes ``fingerprint_given``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return making_room(in_small_batches(docs), "fingerprint").withColumn("fingerprint", simhash("text"))


def linked_in_groups(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of equal key within ``max_distance`` bits, without listing every pair."""
    nodes, at = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    rows, step = np.arange(len(keys)), 1
    while True:
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        near = np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= max_distance
        unite(root, at[rows[near]], at[rows[near] + step])
        step += 1
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(prints: DataFrame, max_distance: int = 2, largest_group: int = 4096) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all within ``max_distance`` bits.

    The 64 bits are cut into so few segments that for any two near fingerprints
    one segment differs in at most one bit. Each segment is indexed once for
    each of its bits, with that bit deleted, so the two meet under an equal
    signature; then their full distance is checked. Within a signature only
    links that join separate groups are kept. Fingerprints whose signature has
    more than ``largest_group`` members are indexed anew with every choice of
    ``max_distance`` bits deleted: whatever meets there is near, and no more than
    2 ** ``max_distance`` fingerprints can.
    """
    segments = max_distance // 2 + 1
    cuts = [BITS * i // segments for i in range(segments + 1)]
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    signatures = []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        signatures += [(number * BITS + bit, _signed(segment & ~(1 << bit))) for bit in range(low, high)]
    indexed = _indexed(distinct, signatures)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["signature", "rest"]):
            new = (frame[["signature", "rest"]].diff() != 0).any(axis=1).to_numpy()
            new[0] = True
            key = np.cumsum(new)
            size = np.bincount(key)[key]
            prints = frame["fingerprint"].to_numpy()
            some = (size > 1) & (size <= largest_group)
            a, b = linked_in_groups(key[some], prints[some], max_distance)
            yield pd.DataFrame({"a": a, "b": b, "crowded": False})
            crowded = np.unique(prints[size > largest_group])
            yield pd.DataFrame({"a": crowded, "b": crowded, "crowded": True})

    found = (indexed.repartition("signature", "rest").sortWithinPartitions("signature", "rest")
             .mapInPandas(link, "a long, b long, crowded boolean"))
    found = stored(found, "near-fingerprints")
    links = found.where("not crowded").select("a", "b")
    crowded = found.where("crowded").select(F.col("a").alias("fingerprint")).distinct()
    if crowded.isEmpty():
        return links
    deletions = [(number, _signed(~sum(1 << bit for bit in bits)))
                 for number, bits in enumerate(combinations(range(BITS), max_distance))]
    met = _indexed(crowded, deletions).groupBy("signature", "rest").agg(F.collect_list("fingerprint").alias("near"))
    return links.unionByName(met.where(F.size("near") > 1).select(
        F.array_min("near").alias("a"), F.explode("near").alias("b")))


def _signed(bits: int) -> int:
    bits &= (1 << BITS) - 1
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _indexed(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """A row for each fingerprint and mask: the mask's number and the bits that it leaves."""
    table = F.array(*[F.struct(F.lit(n).alias("signature"), F.lit(mask).cast("long").alias("mask"))
                      for n, mask in masks])
    return (prints.select("fingerprint", F.explode(table).alias("m"))
            .select("fingerprint", "m.signature", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("rest")))


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, component`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest doc_id that links lead to, and
    ``component`` tells groups apart even where unlike texts share a doc_id. Null,
    empty and blank texts have fingerprint zero and are linked like any others.
    Copies meet as one fingerprint, so a large group of them costs no more.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = stored(first.join(groups, "fingerprint", "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")),
                     "fingerprint-groups")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "component")
