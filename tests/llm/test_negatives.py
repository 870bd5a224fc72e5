"""Hard negatives, against the scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm.negatives import curve_places, mine_hard_negatives


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], np.uint8)
    places = curve_places(cells, 3)
    assert len(set(places)) == len(cells)
    path = cells[sorted(range(len(cells)), key=places.__getitem__)].astype(int)
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def expected_negatives(rows: list[tuple], every: int) -> set[tuple]:
    kept = {}
    for vec_id, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[2], r[1]), reverse=True):
        if all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = [math.floor(256 * x) for x in vector], label
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][0], kept[b][0]))
    found = set()
    for a in (i for i in kept if i % every == 0):
        ranked = sorted((-score(a, b), b) for b in kept if b != a)
        for p_score, p in [r for r in ranked if kept[r[1]][1] == kept[a][1]][:5]:
            fitting = [r for r in ranked if kept[r[1]][1] != kept[a][1] and 80 * -p_score <= 100 * -r[0] <= 100 * -p_score]
            found |= {(a, p, i, n, -p_score, -s) for i, (s, n) in enumerate(fitting[:5], 1)}
    return found


def check(spark, rows: list[tuple], every: int, **sizes: int) -> None:
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("place", F.lit(1))
    found = mine_hard_negatives(vectors, F.col("vec_id") % every == 0, **sizes).collect()
    expected = expected_negatives(rows, every)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) and expected


def test_matches_all_pairs(spark):
    """Two clusters, many equal vectors, and rows that must take no part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(2)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 2]], rng.randrange(3)) for i in range(300)]
    rows += [(i, centres[0], i % 3) for i in range(300, 360)]
    rows += [(400, [1.0, None, 1.0], 1), (410, [math.nan] * 6, 1), (420, None, 1), (430, centres[0], None), (None, centres[0], 1),
             (440, [math.inf] * 6, 1), (450, [0.5], 1), (460, [], 1), (470, [0.0] * 6, 2), (0, centres[0], 0), rows[5],
             (480, [1e9, 0.0, 0.0, 0.0, 0.0, 0.0], 0), (481, [3.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0)]
    check(spark, rows, 10, block_rows=16, lane_blocks=3)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(vectors, F.lit(True)).count() == 0
