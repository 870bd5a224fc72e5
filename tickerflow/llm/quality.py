"""Text quality without hand-made labels.

Simple rules vote on every text, or abstain. They overlap and err; how often
each errs is estimated from how they agree (expectation-maximisation), which
gives every pattern of votes a probability of being a good text. These soft
labels train a linear scorer over hashed words, which also judges texts on
which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import Ragged, WordIndex, in_small_batches, making_room, stored

GOOD, BAD, SILENT = "+", "-", "."
SYMBOLS = "#$%&*|<>{}[]~^=_\\"
WEIGHTS = 1 << 16
WINDOW = 400


def _vote(value: float, good: bool, bad: bool) -> str:
    return BAD if bad else GOOD if good else SILENT


def variety(words: list[str]) -> float:
    """Share of distinct words, made comparable between lengths: the lower of two views of the whole text.

    One is the mean share in windows of 400 words, the last of which ends with
    the text; it shows words that repeat nearby. The other shows passages that
    come again further on: the vocabulary of prose grows at least with the square
    root of its length, so beyond one window that much is expected.
    """
    n = len(words)
    if n <= WINDOW:
        return len(set(words)) / max(1, n)
    starts = [*range(0, n - WINDOW, WINDOW), n - WINDOW]
    nearby = sum(len(set(words[at:at + WINDOW])) for at in starts) / (WINDOW * len(starts))
    return min(nearby, len(set(words)) / (WINDOW * n) ** 0.5)


def votes(text: str | None) -> str:
    """One character for each rule: symbols, shouting, variety, menus, word length, stops, repeated lines."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return BAD + SILENT * 6
    symbols = sum(map(text.count, SYMBOLS)) / len(text)
    shouted = sum(map(str.isupper, words)) / n
    varied = variety(words) if n >= 20 else None
    menus = text.count(" | ") / n
    length = len(text) / n - 1
    stops = (text.count(".") + text.count(",") + text.count("?")) / n
    lines = [line for line in text.split("\n") if line]
    repeated = 1 - len(set(lines)) / max(1, len(lines))
    return "".join((
        _vote(symbols, symbols < 0.002, symbols > 0.02),
        _vote(shouted, shouted < 0.05, shouted > 0.3),
        SILENT if varied is None else _vote(varied, varied > 0.55, varied < 0.35),
        BAD if menus > 0.05 else SILENT,
        _vote(length, 3.5 < length < 6, length > 7.5 or length < 2.5),
        _vote(stops, 0.08 < stops < 0.3, stops < 0.03),
        BAD if repeated > 0.3 else SILENT))


def estimate_labels(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Probability of a good text for each vote pattern, and each rule's estimated accuracy when it votes.

    The rules are taken to err independently given the text's true class. The
    first guess is the majority; a rule's rates are smoothed by a few votes.
    """
    if not patterns:
        return {}, np.zeros(0)
    table = np.array([list(p) for p in patterns])
    cast = np.stack([table == GOOD, table == BAD, table == SILENT], axis=2).astype(float)
    balance = cast[:, :, 0].sum(axis=1) - 2 * cast[:, :, 1].sum(axis=1)
    good = 1 / (1 + np.exp(-balance))
    for _ in range(rounds):
        share = np.clip((good @ counts + 1) / (counts.sum() + 2), 0.01, 0.99)
        rates = []
        for part, prior in ((good, (3, 1, 2)), (1 - good, (1, 3, 2))):
            seen = np.einsum("p,prv->rv", part * counts, cast) + np.array(prior)
            rates.append(seen / seen.sum(axis=1, keepdims=True))
        logs = [np.einsum("prv,rv->p", cast, np.log(r)) for r in rates]
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0] + np.log((1 - share) / share), -50, 50)))
    right = share * rates[0][:, 0] + (1 - share) * rates[1][:, 1]
    voted = right + share * rates[0][:, 1] + (1 - share) * rates[1][:, 0]
    return dict(zip(patterns, good.tolist())), right / voted


def _shape(word: str) -> str:
    kinds = ["A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else c for c in word]
    return "".join(c for i, c in enumerate(kinds) if not i or c != kinds[i - 1])[:8]


def _bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % WEIGHTS


class Features:
    """Hashed features of texts: each word, its shape and length, and how much the text repeats itself."""

    def __init__(self) -> None:
        self.reset()

    def reset(self) -> None:
        self.words, self.rows = WordIndex(), Ragged(np.int64)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, bucket, value`` of all non-zero features; a text's word features sum to 3."""
        if len(self.words) > 400_000:
            self.reset()
        split = [text.split() or [""] for text in texts]
        places = self.words.of([w for words in split for w in words])
        if fresh := self.words.fresh:
            self.rows.append(np.array([_bucket(f) for w in fresh for f in (
                "word " + w.lower(), "shape " + _shape(w), f"length {min(len(w), 16)}")]), np.full(len(fresh), 3))
            self.words.fresh = []
        lengths = np.array([len(words) for words in split], int)
        buckets, _ = self.rows.take(places)
        owner = np.repeat(np.arange(len(texts)), 3 * lengths)
        varied = [_bucket(f"variety {int(10 * variety(words))}") for words in split]
        return (np.concatenate((owner, np.arange(len(texts)))),
                np.concatenate((buckets, np.array(varied, int))),
                np.concatenate((1 / lengths[owner], np.ones(len(texts)))))


def fit_scorer(texts: list[str], good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    weights, slope = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    if not len(texts):
        return weights
    features, keys, values = Features(), [], []
    for at in range(0, len(texts), 500):
        owner, bucket, value = features.of(texts[at:at + 500])
        key, place = np.unique((owner + at) * WEIGHTS + bucket, return_inverse=True)
        keys.append(key)
        values.append(np.bincount(place, value))
    (owner, bucket), value = np.divmod(np.concatenate(keys), WEIGHTS), np.concatenate(values)
    for _ in range(steps):
        z = np.bincount(owner, value * weights[bucket], len(texts)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - good) / len(texts)
        gradient = np.append(np.bincount(bucket, value * error[owner], WEIGHTS), error.sum()) + 1e-5 * weights
        slope = 0.9 * slope + gradient
        weights = weights - 2.0 * slope
    return weights


def score_quality(docs: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """``docs`` with ``votes``, ``label`` (probability from the votes), ``quality`` (the scorer's) and ``keep``.

    Votes and their patterns cover all rows; the scorer is fitted to
    ``sample_rows`` of them, chosen by a hash of doc_id. ``keep`` is a quality of
    0.5 or more. Null and empty texts are voted down by the first rule. A column
    of ``docs`` that is named like an added one is returned as ``<name>_given``.
    """
    docs = making_room(docs, "votes", "label", "quality", "keep")
    spark = in_small_batches(docs).sparkSession

    @F.pandas_udf("string")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype=object)

    cast = stored(docs.select("doc_id", voted("text").alias("votes")), "votes")
    seen = cast.groupBy("votes").count().orderBy("votes").toPandas()
    label, _ = estimate_labels(seen["votes"].tolist(), seen["count"].to_numpy())
    chosen = cast.orderBy(F.xxhash64("doc_id"), "doc_id", "votes").limit(sample_rows).select("doc_id").distinct()
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
              .orderBy("doc_id", "text").toPandas())
    weights = fit_scorer(sample["text"].tolist(), np.array([label[votes(t)] for t in sample["text"]]))
    shared = spark.sparkContext.broadcast((label, weights))

    @F.pandas_udf("votes string, label double, quality double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        (known, fitted), features = shared.value, Features()
        for texts in batches:
            texts, scores = texts.fillna("").tolist(), []
            for at in range(0, len(texts), 500):
                part = texts[at:at + 500]
                owner, bucket, value = features.of(part)
                z = np.bincount(owner, value * fitted[bucket], len(part)) + fitted[-1]
                scores += (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()
            found = [votes(t) for t in texts]
            yield pd.DataFrame({"votes": found, "label": [known[v] for v in found], "quality": scores})

    return (making_room(docs, "judged").withColumn("judged", judged("text"))
            .withColumns({name: F.col(f"judged.{name}") for name in ("votes", "label", "quality")})
            .withColumn("keep", F.col("quality") >= 0.5).drop("judged").toDF(*docs.columns, "votes", "label", "quality", "keep"))
