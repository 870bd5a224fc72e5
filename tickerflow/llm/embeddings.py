"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import stored, unite, whole_groups
from tickerflow.llm.components import connected_components

BLOCK = 2048


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform: nearly a random rotation, in n log n steps."""
    rows, size = vectors.shape
    for flips in signs:
        vectors, width = vectors * flips, 1
        while width < size:
            halves = vectors.reshape(rows, -1, 2, width)
            vectors = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]),
                               axis=2).reshape(rows, size)
            width *= 2
    return vectors


def polytope_keys(vectors: np.ndarray, tables: int, width: int, probes: int, seed: int) -> np.ndarray:
    """Bucket numbers of each vector, ``tables * probes ** width`` of them, sorted.

    A hash is the axis, with its sign, that lies nearest to the rotated vector.
    A table joins ``width`` hashes; each hash also takes its next nearest axes.
    """
    rows, length = vectors.shape
    size = 1 << max(0, length - 1).bit_length()
    padded = np.zeros((rows, size))
    padded[:, :length] = vectors
    draws = np.random.default_rng(seed)
    keys = []
    for number in range(tables):
        axes = []
        for _ in range(width):
            turned = rotate(padded, draws.choice((-1.0, 1.0), (3, size)))
            nearest = np.argsort(-np.abs(turned), axis=1)[:, :probes]
            axes.append(2 * nearest + (np.take_along_axis(turned, nearest, 1) < 0))
        for chosen in product(range(min(probes, size)), repeat=width):
            code = np.full(rows, number, np.int64)
            for hashed, rank in zip(axes, chosen):
                code = code * (2 * size) + hashed[:, rank]
            keys.append(code)
    return np.sort(np.stack(keys, axis=1), axis=1)


def _links_of_bucket(group: pd.DataFrame, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the copies behind its links that this bucket has to count, and the root of its links."""
    vectors, keys = np.stack(group["unit"].to_numpy()), np.stack(group["keys"].to_numpy())
    copies, side = group["copies"].to_numpy(), group["side"].to_numpy()
    here = group["key"].iloc[0]
    counts, root = np.zeros(len(group), np.int64), np.arange(len(group))
    two_blocks = group["low"].iloc[0] != group["high"].iloc[0]
    for top in range(0, len(group), BLOCK):
        for left in range(top, len(group), BLOCK):
            near = vectors[top:top + BLOCK] @ vectors[left:left + BLOCK].T >= least_cosine
            a, b = np.nonzero(np.triu(near, 1) if left == top else near)
            a, b = a + top, b + left
            if two_blocks:
                a, b = a[apart := side[a] != side[b]], b[apart]
            unite(root, a, b)
            for at in range(0, len(a), 100_000):  # a pair counts in the first bucket that it shares
                i, j = a[at:at + 100_000], b[at:at + 100_000]
                shared = (keys[i][:, :, None] == keys[j][:, None, :]).any(axis=2)
                first = keys[i, shared.argmax(axis=1)] == here
                np.add.at(counts, i[first], copies[j[first]])
                np.add.at(counts, j[first], copies[i[first]])
    return counts, root


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, tables: int = 8, probes: int = 2,
                 bucket_rows: int = 1000, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors of the same label are linked if their cosine, in double
    precision, reaches ``least_cosine``. Candidates share a bucket of one of
    ``tables`` hash tables; tables join more hashes as the input grows, so
    that buckets of unlike vectors stay near ``bucket_rows`` rows. Equal vectors
    are compared once. A bucket beyond 2048 rows is cut into blocks, and each
    pair of blocks is compared in a group of its own.

    Links are counted where they are found, and never listed. A null label, and
    a vector that is null, empty, zero or holds null or non-finite numbers, has
    no links. Rows that share a vec_id count as one node of the graph.
    """
    whole = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(whole, F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
              & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x)))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), whole.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"), norm.alias("norm"))
    classes = stored(rows.where("usable").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                          F.first("norm").alias("norm")), "vector-classes")
    count = classes.count()
    length = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(1, round(np.log(max(1, count / (10 * bucket_rows))) / np.log(2 * length)) + 1) if count else 1

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len)
            for size, part in batch.groupby(lengths):
                unit = np.stack(part["vector"].to_numpy()) / part["norm"].to_numpy()[:, None]
                keys = polytope_keys(unit, tables, width, probes, seed)
                yield pd.DataFrame({"first_id": part["first_id"], "copies": part["copies"],
                                    "kind": part["label"] + f"/{size}", "unit": list(unit), "keys": list(keys)})

    placed = stored(classes.mapInPandas(
        hashed, "first_id long, copies long, kind string, unit array<double>, keys array<long>"), "vector-keys")
    crowded = (placed.select("kind", F.explode("keys").alias("key")).groupBy("kind", "key").count()
               .where(F.col("count") > BLOCK)
               .select("kind", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    side = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    cells = (placed.withColumn("key", F.explode("keys")).join(crowded, ["kind", "key"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("side", side)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    group = ["kind", "key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, group, rows=20_000):
            for _, bucket in frame.groupby(group, sort=False):
                if len(bucket) > 1:
                    counts, root = _links_of_bucket(bucket, least_cosine)
                    ids = bucket["first_id"].to_numpy()
                    some = (counts > 0) | (root != np.arange(len(root)))
                    yield pd.DataFrame({"a": ids[some], "b": ids[root[some]], "n": counts[some]})

    found = stored(cells.drop("other", "blocks").repartition(*group).sortWithinPartitions(*group)
                   .mapInPandas(compare, "a long, b long, n long"), "vector-links")
    linked = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "first_id")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    results = (classes.join(linked, "first_id", "left").join(groups, "first_id", "left")
               .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(results, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
