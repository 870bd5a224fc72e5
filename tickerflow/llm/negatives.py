"""Hard negatives for contrastive training, mined from blocks of vectors with zone maps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.common import stored

BLOCK = "n int, vectors binary, kind string, low binary, high binary"
FOUND = "query_id long, positive_id long, score long, found_id long"
FREE = 2 ** 62  # no limit to a score


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256, block_rows: int = 1024, lane_blocks: int = 64) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score almost as high.

    ``vectors`` has ``vec_id long, embedding array, label``; ``anchor`` is a
    condition on its rows. A score is the inner product of two vectors whose
    components x were replaced by floor(``scale`` * x). An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. For
    each of them, the ``negatives`` highest rows of other labels are returned
    whose scores lie between ``percent`` % of the positive's and the
    positive's own. Ties go to the smaller id.

    The rows are written in the order of a Hilbert curve, in blocks of
    ``block_rows``, each with the least and greatest value of every dimension
    and its count of every label. These limit the scores that an anchor can
    reach in a block, so only blocks that may change its result are joined to
    it. Each task scores up to ``lane_blocks`` blocks and hands on only the
    best rows of each anchor. Vectors that point everywhere alike leave little
    to skip: then every block is read for every anchor.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label, vector or component, or with
    a component that isn't finite, take no part. Shorter vectors count as
    filled up with zeros. Of rows that share an id, the one with the smallest
    label and vector counts. Scores must fit a long. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    row = F.struct(F.col("label").cast("long").alias("label"), "embedding", F.coalesce(anchor, F.lit(False)).alias("asks"))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
              .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"))
    dims = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    curve = F.pandas_udf(lambda rows: pd.Series(hilbert_keys(matrix(rows, dims))), "binary")
    usable = stored(usable.withColumn("place", curve("embedding")), "vectors")

    blocks = stored(packed(usable, ["vec_id", "label"], dims, scale, block_rows), "blocks")
    asked = usable.where("asks").drop("asks")
    every = asked.select("*", F.lit(-1).cast("long").alias("positive_id"), F.lit(-FREE).alias("least"),
                         F.lit(FREE).alias("most"))
    near = stored(highest(every, blocks, True, positives, dims, scale, lane_blocks), "positives")
    least = F.expr(f"(score * {percent} + 99) div 100")
    windows = near.where("score >= 0").select(F.col("query_id").alias("vec_id"), F.col("found_id").alias("positive_id"),
                                              least.alias("least"), F.col("score").alias("most"))
    found = highest(asked.join(windows, "vec_id"), blocks, False, negatives, dims, scale, lane_blocks)
    scores = near.select("query_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["query_id", "positive_id"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def highest(asked: DataFrame, blocks: DataFrame, same: bool, k: int, dims: int, scale: int, lane: int) -> DataFrame:
    """The ``k`` best rows for each row of ``asked``: of its own label if ``same``, else of others.

    Scores must lie between the row's ``least`` and ``most``.
    """
    names = ["vec_id", "label", "positive_id", "least", "most"]
    groups = stored(packed(asked, names, dims, scale, 256), "asked")
    n_blocks = blocks.count()
    chunks = max(1, -(-n_blocks // 4096))  # of zone maps, about 1 kB each for 64 dimensions
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(chunks)).alias("chunk"))
             .agg(F.collect_list(F.struct("block", "n", "low", "high", "label")).alias("zones")))
    queries = groups.select(F.col("block").alias("group"), F.struct(*names, "vectors", "kind").alias("asked"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))
    pairs = (queries.withColumn("chunk", every)
             .join(F.broadcast(zones) if chunks <= 8 else zones, "chunk"))
    chosen = stored(pairs.mapInArrow(lambda batches: needed(batches, same, k, dims), "group long, block long"), "pairs")

    payload = blocks.select("block", F.struct("vec_id", "label", "vectors", "kind").alias("held"))
    lanes = (chosen.join(payload, "block").join(queries, "group")
             .withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(max(1, -(-n_blocks // lane)))))
             .repartition("group", "lane").sortWithinPartitions("group", "lane"))
    best = lanes.select("group", "lane", "asked", "held").mapInArrow(lambda batches: scored(batches, same, k, dims), FOUND)
    order = Window.partitionBy("query_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """The vectors as rows of ``dims`` numbers, filled up with zeros."""
    if len(vectors) and (vectors.str.len() == dims).all():
        return np.stack(vectors.to_list()).astype(np.float64)
    held = np.zeros((len(vectors), dims))
    for row, vector in zip(held, vectors):
        row[:len(vector)] = vector
    return held


def hilbert_keys(vectors: np.ndarray, bits: int = 2) -> list[bytes]:
    """Places of the directions of vectors on a Hilbert curve with ``2 ** bits`` steps in each dimension."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, length, out=np.zeros_like(vectors), where=(length > 0) & np.isfinite(length))
    cells = (unit * np.sqrt(vectors.shape[1]) + 2) * (1 << bits) / 4
    return curve_places(np.clip(cells, 0, (1 << bits) - 1).astype(np.uint8), bits)


def curve_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places of cells on the curve, to be compared as bytes.

    Skilling's transform ("Programming the Hilbert curve", 2004), applied to all cells at a time.
    """
    cell = cells.T.copy()
    levels = [np.uint8(1 << level) for level in range(bits - 1, 0, -1)]
    for bit in levels:
        for axis in cell:
            turned = axis & bit > 0
            swapped = np.where(turned, 0, (cell[0] ^ axis) & (bit - 1)).astype(np.uint8)
            cell[0] ^= np.where(turned, bit - 1, swapped).astype(np.uint8)
            axis ^= swapped
    cell = np.bitwise_xor.accumulate(cell, axis=0)
    turn = np.zeros_like(cell[0])
    for bit in levels:
        turn ^= np.where(cell[-1] & bit > 0, bit - 1, 0).astype(np.uint8)
    cell ^= turn
    planes = np.concatenate([cell >> level & 1 for level in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def packed(rows: DataFrame, names: list[str], dims: int, scale: int, size: int) -> DataFrame:
    """``rows`` in blocks of up to ``size`` neighbours on the curve: columns and vectors as bytes, with the zone map of the vectors."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), size):
                part = frame.iloc[first:first + size].sort_values("vec_id", kind="stable")
                values = np.floor(matrix(part["embedding"], dims) * scale)
                peak = np.abs(values).max(initial=0)
                kind = "<i2" if peak < 2 ** 15 else "<i4" if peak < 2 ** 31 else "<f8"
                columns = {name: part[name].to_numpy(np.int64).tobytes() for name in names}
                yield pd.DataFrame([columns | {"n": len(part), "vectors": values.astype(kind).tobytes(), "kind": kind,
                                               "low": values.min(0).tobytes(), "high": values.max(0).tobytes()}])

    ordered = rows.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = ordered.select("embedding", *names).mapInPandas(pack, f"{BLOCK}, " + ", ".join(f"{n} binary" for n in names))
    return blocks.withColumn("block", F.monotonically_increasing_id())


def longs(held: dict, name: str) -> np.ndarray:
    return np.frombuffer(held[name], np.int64)


def values_of(held: dict, dims: int) -> np.ndarray:
    return np.frombuffer(held["vectors"], held["kind"]).reshape(-1, dims).astype(np.float64)


def needed(batches: Iterator[pa.RecordBatch], same: bool, k: int, dims: int) -> Iterator[pa.RecordBatch]:
    """The blocks that may hold one of the ``k`` best rows for some row of a group, by their zone maps."""
    for batch in batches:
        for row in batch.to_pylist():
            zones, group = row["zones"], row["asked"]
            low, high = (np.stack([np.frombuffer(z[end], np.float64) for z in zones]).T for end in ("low", "high"))
            asked, label = values_of(group, dims), longs(group, "label")
            up, down = np.maximum(asked, 0), np.minimum(asked, 0)
            least_score, most_score = up @ low + down @ high, up @ high + down @ low
            slack = 1e-9 * (np.abs(least_score) + np.abs(most_score))  # for rounding beyond 2^53
            least_score, most_score = least_score - slack, most_score + slack
            held = [dict(zip(*np.unique(longs(z, "label"), return_counts=True))) for z in zones]
            own = {name: np.array([counts.get(name, 0) for counts in held]) for name in np.unique(label)}
            own = np.stack([own[name] for name in label])
            fitting = own if same else np.array([z["n"] for z in zones]) - own
            least, most = longs(group, "least")[:, None], longs(group, "most")[:, None]
            # blocks that lie wholly within the limits promise k rows, one more for the row itself
            sure = np.where((least_score >= least) & (most_score <= most), fitting, 0)
            order = np.argsort(-least_score, axis=1)
            enough = np.take_along_axis(sure, order, 1).cumsum(1) > k
            at = np.take_along_axis(order, enough.argmax(1)[:, None], 1)
            promised = np.where(enough[:, -1:], np.take_along_axis(least_score, at, 1), -np.inf)
            may = (fitting > 0) & (most_score >= np.maximum(least, promised)) & (least_score <= most)
            blocks = np.array([z["block"] for z in zones])[may.any(0)]
            yield pa.RecordBatch.from_pydict({"group": np.full_like(blocks, row["group"]), "block": blocks})


def scored(batches: Iterator[pa.RecordBatch], same: bool, k: int, dims: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each lane of blocks for each row of a group; rows come sorted by both."""
    lane, best = None, []
    for row in (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
        if lane != (lane := (row["group"], row["lane"])) and best:
            yield pa.RecordBatch.from_pandas(leading(best, k), preserve_index=False)
            best = []
        best.append(best_of_block(row["asked"], row["held"], same, k, dims))
        if len(best) > 8:
            best = [leading(best, k)]
    if best:
        yield pa.RecordBatch.from_pandas(leading(best, k), preserve_index=False)


def leading(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    rows = pd.concat(found).sort_values(["score", "found_id"], ascending=[False, True])
    return rows.groupby(["query_id", "positive_id"]).head(k)


def best_of_block(asked: dict, held: dict, same: bool, k: int, dims: int) -> pd.DataFrame:
    a, b = values_of(asked, dims), values_of(held, dims)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * dims >= 2 ** 53:  # more digits than a double has
        a, b = a.astype(np.longdouble), b.astype(np.longdouble)
    scores = a @ b.T
    ids, label = longs(held, "vec_id"), longs(held, "label")
    fits = (longs(asked, "label")[:, None] == label) == same
    fits &= longs(asked, "vec_id")[:, None] != ids
    fits &= (scores >= longs(asked, "least")[:, None]) & (scores <= longs(asked, "most")[:, None])
    scores = np.where(fits, scores, -np.inf)
    limit = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1, None]
    above, level = scores > limit, fits & (scores == limit)
    rows, columns = np.nonzero(above | level & (level.cumsum(1) <= k - above.sum(1, keepdims=True)))
    return pd.DataFrame({"query_id": longs(asked, "vec_id")[rows], "positive_id": longs(asked, "positive_id")[rows],
                         "score": scores[rows, columns].astype(np.int64), "found_id": ids[columns]})
