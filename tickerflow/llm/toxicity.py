"""Toxicity scores from a small bidirectional gated recurrent network, trained and run in NumPy.

The network reads windows of words. Each word comes as numbers from the word
itself and from its characters; two gated recurrent units read the window in
either direction, attention weighs their states, and one unit scores the sum.
A document's score is that of its worst window.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import Growing, WordIndex, in_small_batches, making_room, release

WINDOW, STEP = 24, 12
HIDDEN = 8
INPUTS = 4
MOST_WORDS = 100_000  # whose inputs a worker process remembers
PRIOR_DOCS = 5.0
CUT = 0.3  # a text counts as toxic from this score on


def core(word: str) -> str:
    return word.strip(".,;:!?\"'()[]{}<>*#$%&|-_")


@lru_cache(50_000)
def char_grams(word: str) -> frozenset[str]:
    padded = f"^{word}$"
    return frozenset(sys.intern(padded[i:i + 3]) for i in range(len(padded) - 2))


def parts(text: str) -> tuple[frozenset, frozenset]:
    """The distinct words of a text, and the distinct runs of three characters in them."""
    words = frozenset(sys.intern(core(w)) for w in text.lower().split())
    return words, frozenset().union(*map(char_grams, words))


class Evidence:
    """How much more often toxic texts than others hold a word or three characters, as log ratios."""

    def __init__(self, texts: list[tuple[frozenset, frozenset]], toxic: np.ndarray) -> None:
        share = min(max(float(np.mean(toxic)), 1e-3), 1 - 1e-3) if len(texts) else 0.5
        self.words, self.grams = (self._ratios([t[i] for t in texts], toxic, share) for i in (0, 1))

    @staticmethod
    def _ratios(texts: list[frozenset], toxic: np.ndarray, share: float) -> dict[str, float]:
        counts = Counter(), Counter()
        for keys, label in zip(texts, toxic):
            counts[label].update(keys)
        odds = lambda n, part: (n + PRIOR_DOCS * part) / part
        ratios = {key: float(np.log(odds(counts[1][key], share) / odds(counts[0][key], 1 - share)))
                  for key in counts[0].keys() | counts[1].keys()}
        return {key: ratio for key, ratio in ratios.items() if abs(ratio) >= 0.1}

    def of(self, words: list[str]) -> np.ndarray:
        """The network's inputs for each word: from the word, and the mean and peak over its characters."""
        out = np.zeros((len(words), INPUTS), np.float32)
        for i, word in enumerate(map(core, words)):
            if word:
                padded = f"^{word}$"
                grams = [self.grams.get(g, 0.0) for g in {padded[i:i + 3] for i in range(len(padded) - 2)}]
                out[i] = self.words.get(word, 0.0), sum(grams) / len(grams), max(grams), 1.0
        return out


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of all windows (-1: none) in texts laid end to end, and each window's text."""
    count = np.maximum(1, -(-(lengths - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    inside = number[:, None] * STEP + np.arange(WINDOW)
    first = np.cumsum(lengths) - lengths
    return np.where(inside < lengths[owner][:, None], inside + first[owner][:, None], -1), owner


class Network:
    """Weights: ``x`` from inputs to the gates of both directions, ``h`` from state to gates, ``a`` for attention."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.p = {"x": draw.normal(0, 0.4, (INPUTS, 2, 3 * HIDDEN)), "b": np.zeros((2, 3 * HIDDEN)),
                  "h": draw.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)), "a": draw.normal(0, 0.3, 2 * HIDDEN),
                  "o": draw.normal(0, 0.3, 2 * HIDDEN), "c": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def gate_inputs(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, ``words x 2 x 3 * HIDDEN``; computed once for each distinct word."""
        return (np.tensordot(features, self.p["x"], 1) + self.p["b"]).astype(np.float32)

    def forward(self, gates: np.ndarray, index: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The score of each row of word places in ``index``; ``keep`` collects what training needs."""
        n, steps = index.shape
        state = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((steps, 2, n, HIDDEN), np.float32)
        for t in range(steps):
            x = np.stack((gates[index[:, t], 0], gates[index[:, steps - 1 - t], 1]))
            u = state @ self.p["h"]
            zr = 1 / (1 + np.exp(-(x[..., :2 * HIDDEN] + u[..., :2 * HIDDEN])))
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN:] + r * u[..., 2 * HIDDEN:])
            if keep is not None:
                keep.append((state, u[..., 2 * HIDDEN:], z, r, new))
            state = new + z * (state - new)
            states[t] = state
        both = np.concatenate((states[:, 0], states[::-1, 1]), axis=-1)
        weight = np.exp(np.minimum(both @ self.p["a"], 30))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", weight, both)
        score = 1 / (1 + np.exp(-(pooled @ self.p["o"] + self.p["c"])))
        if keep is not None:
            keep.append((both, weight, pooled))
        return score

    def worst(self, gates: np.ndarray, index: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """The highest window score of each text."""
        out = np.zeros(texts, np.float32)
        for at in range(0, len(index), 2048):
            np.maximum.at(out, owner[at:at + 2048], self.forward(gates, index[at:at + 2048]))
        return out

    def gradients(self, features: np.ndarray, index: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through attention and time."""
        keep: list = []
        score = self.forward(self.gate_inputs(features), index, keep)
        both, weight, pooled = keep.pop()
        n, steps = index.shape
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        d = (score - toxic) / n
        g["o"], g["c"][0] = pooled.T @ d, d.sum()
        d_pooled = d[:, None] * self.p["o"]
        d_weight = np.einsum("tnk,nk->tn", both, d_pooled)
        d_logit = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["a"] = np.einsum("tn,tnk->k", d_logit, both)
        d_both = weight[..., None] * d_pooled + d_logit[..., None] * self.p["a"]
        d_states = np.stack((d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]), axis=1)
        carried = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(steps)):
            state, u_new, z, r, new = keep[t]
            total = carried + d_states[t]
            d_new = total * (1 - z) * (1 - new ** 2)
            d_z, d_r = total * (state - new) * z * (1 - z), d_new * u_new * r * (1 - r)
            d_x = np.concatenate((d_z, d_r, d_new), axis=-1)
            d_u = np.concatenate((d_z, d_r, d_new * r), axis=-1)
            g["h"] += state.transpose(0, 2, 1) @ d_u
            carried = total * z + d_u @ self.p["h"].transpose(0, 2, 1)
            for side, words in enumerate((index[:, t], index[:, steps - 1 - t])):
                g["x"][:, side] += features[words].T @ d_x[side]
                g["b"][side] += d_x[side].sum(axis=0)
        return g


class Scorer:
    """Evidence and network together; ``scores`` gives one number for each text."""

    def __init__(self, evidence: Evidence, network: Network) -> None:
        self.evidence, self.network = evidence, network
        self.reset()

    def reset(self) -> None:
        self.words = WordIndex()
        self.words[""] = 0
        self.gates = Growing(np.float32, self.network.gate_inputs(np.zeros((1, INPUTS), np.float32)), room=2 * MOST_WORDS)

    def forget_rare(self) -> None:
        """Keep the inputs of common words only; most words of a corpus occur once or twice."""
        self.words.uses[0] = 1 << 40  # what stands for no word stays first
        self.gates.refill(self.gates.values[self.words.keep_common()])
        if len(self.words) > MOST_WORDS // 2:
            self.reset()

    def scores(self, texts: list[str]) -> np.ndarray:
        if len(self.words) > MOST_WORDS:
            self.forget_rare()
        split = [text.lower().split() for text in texts]
        places = self.words.of([w for words in split for w in words])
        if self.words.fresh:
            self.gates.append(self.network.gate_inputs(self.evidence.of(self.words.fresh)))
            self.words.fresh = []
        inside, owner = windows(np.array([len(words) for words in split], int))
        return self.network.worst(self.gates.values, np.append(places, 0)[inside], owner, len(texts)).astype(float)


def train(texts: list[str], toxic: np.ndarray, folds: int = 4, steps: int = 1200, seed: int = 5) -> Scorer:
    """Fit a scorer to whole labelled texts.

    The evidence for a text's words comes from the other folds, so the network
    learns how far to trust words that it sees in new texts. A toxic text
    teaches by the window with most evidence, as few of its words are toxic;
    other texts by that window and by one drawn at random. Last, the scores are
    shifted so that ``CUT`` separates the texts best.
    """
    draw = np.random.default_rng(seed)
    toxic, held = np.asarray(toxic, int), [parts(text) for text in texts]
    evidence, network = Evidence(held, toxic), Network()
    if not 0 < toxic.sum() < len(toxic):
        network.p["c"][:], network.p["o"][:] = (4.0 if toxic.any() else -4.0), 0
        return Scorer(evidence, network)
    fold = draw.permutation(len(texts)) % folds
    seen, features, labels = [], [], []
    for k in np.unique(fold):
        others = Evidence([h for h, f in zip(held, fold) if f != k], toxic[fold != k])
        index, label = WordIndex(), toxic[fold == k]
        index[""] = 0
        own = [text.lower().split() for text, f in zip(texts, fold) if f == k]
        places = index.of([w for words in own for w in words])
        known = np.concatenate((np.zeros((1, INPUTS), np.float32), others.of(index.fresh)))
        inside, owner = windows(np.array([len(words) for words in own]))
        inside = np.append(places, 0)[inside]
        seen.append((known, inside, owner, label))
        weight = np.maximum(known[:, 0], 0)[inside].sum(axis=1) + draw.random(len(inside)) * 1e-3
        order = np.lexsort((-weight, owner))
        first = np.unique(owner[order], return_index=True)[1]
        any_one = first + (draw.random(len(first)) * np.bincount(owner)).astype(int)
        features += [known[inside[order[first]]], known[inside[order[any_one[label == 0]]]]]
        labels += [label, np.zeros((label == 0).sum(), int)]
    features, labels = np.concatenate(features), np.concatenate(labels)
    groups = [np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)]
    mean, square = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(groups[0], 24), draw.choice(groups[1], 72)])
        places = np.arange(len(chosen) * WINDOW).reshape(len(chosen), WINDOW)
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in network.gradients(features[chosen].reshape(-1, INPUTS), places, labels[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.p[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                             / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    worst = [network.worst(network.gate_inputs(known), inside, owner, len(label))
             for known, inside, owner, label in seen]
    network.p["c"] += best_shift(np.concatenate(worst), np.concatenate([label for *_, label in seen]))
    return Scorer(evidence, network)


def best_shift(scores: np.ndarray, toxic: np.ndarray) -> float:
    """What to add before the last sigmoid so that ``CUT`` gives the best F1."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    quality = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    last = int(np.argmax(quality))
    logit = lambda p: np.log(p / (1 - p))
    ranked = np.clip(scores[order], 1e-6, 1 - 1e-6)
    between = (logit(ranked[last]) + logit(ranked[min(last + 1, len(order) - 1)])) / 2
    return float(logit(CUT) - between)


def training_sample(docs: DataFrame, labels: DataFrame, most_each: int = 2500) -> pd.DataFrame:
    """``text, toxic`` of labelled documents: at most ``most_each`` for either label, chosen by a hash of doc_id.

    Documents whose crc32(doc_id) leaves 2 when divided by 4 are held out.
    """
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most_each) for label in (0, 1)]
    bounded = F.broadcast(chosen[0].unionByName(chosen[1]))
    return (docs.select("doc_id", "text").join(bounded, "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").orderBy("doc_id").toPandas())


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1 for each whole text, null and empty ones included.

    The network is fitted to a bounded sample of labelled documents; the score
    depends on nothing but the text. Every overlapping window is scored. A column
    ``toxicity`` of ``docs`` is returned as ``toxicity_given``.
    """
    sample = training_sample(docs, labels)
    scorer = train(sample["text"].tolist(), sample["toxic"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((scorer.evidence, scorer.network))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release()
        own = Scorer(*shared.value)
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series(np.concatenate([own.scores(texts[at:at + 250]) for at in range(0, len(texts), 250)]
                                           or [np.zeros(0)]))

    return making_room(in_small_batches(docs), "toxicity").withColumn("toxicity", scored("text"))
