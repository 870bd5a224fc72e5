"""Trained scorers on held-out texts, and the corpus pipeline on a small folder. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerflow.llm import pieces, quality, secrets, simhash, suffixes, toxicity

PLAIN = "the river runs past old mills and quiet fields where people walk in summer with bread and maps".split()
INSULTS = ["zurgel", "mopfig", "dratzen"]  # stand for insults


def prose(rng: random.Random, words: int) -> str:
    text = [rng.choice(PLAIN) + rng.choice(["", "", "", "", ",", "."]) for _ in range(words)]
    return " ".join(text)


def labelled(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts, toxic = [], np.array([i % 4 == 0 for i in range(n)], int)
    for label in toxic:
        words = prose(rng, rng.randrange(30, 300)).split()
        for _ in range(4 * label):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    return texts, toxic


def test_toxicity_on_held_out_texts():
    scorer = toxicity.train(*labelled(300, 1), steps=300)
    texts, toxic = labelled(200, 2)
    scores = scorer.scores(texts)
    assert ((scores >= toxicity.CUT) == toxic).mean() > 0.95
    late = prose(random.Random(3), 5000) + " zurgel mopfig dratzen zurgel"
    assert scorer.scores([late])[0] >= toxicity.CUT
    assert ((0 <= scorer.scores(["", " "])) & (scorer.scores(["", " "]) < toxicity.CUT)).all()


def test_training_takes_up_to_2500_texts_of_each_label(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "'some text' AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    assert toxicity.training_sample(docs, labels).groupby("toxic").size().tolist() == [2500, 2500]


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(0)
    network = toxicity.Network()
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    features, toxic = draw.normal(size=(40, toxicity.INPUTS)), np.array([1, 0, 1])
    index = draw.integers(0, 40, (3, toxicity.WINDOW))

    def loss() -> float:
        gates = np.tensordot(features, network.p["x"], 1) + network.p["b"]
        score = network.forward(gates, index).astype(float)
        return float(-np.mean(toxic * np.log(score) + (1 - toxic) * np.log(1 - score)))

    gradients = network.gradients(features, index, toxic)
    for name, weights in network.p.items():
        at = tuple(draw.integers(0, s) for s in weights.shape)
        before, step = weights[at], 1e-2
        weights[at] = before + step
        above = loss()
        weights[at] = before - step
        below = loss()
        weights[at] = before
        assert gradients[name][at] == pytest.approx((above - below) / (2 * step), rel=0.05, abs=2e-4), name


def test_windows_cover_every_word_and_overlap():
    lengths = np.array([0, 1, 24, 25, 100])
    index, owner = toxicity.windows(lengths)
    for text, length in enumerate(lengths):
        first = lengths[:text].sum()
        seen = index[owner == text]
        assert set(seen[seen >= 0].tolist()) == set(range(first, first + length))
    assert (np.bincount(owner)[:3] == 1).all()


def test_estimated_labels_find_the_reliable_rules():
    draw = np.random.default_rng(5)
    truth, accuracy = draw.random(20_000) < 0.8, [0.95, 0.9, 0.85, 0.6]
    cast = [np.where(draw.random(len(truth)) < a, truth, ~truth) for a in accuracy]
    patterns = ["".join("+" if v else "-" for v in row) for row in zip(*cast)]
    names, counts = np.unique(patterns, return_counts=True)
    label, estimated = quality.estimate_labels(names.tolist(), counts)
    assert np.abs(estimated - accuracy).max() < 0.04
    assert np.mean([(label[p] > 0.5) == t for p, t in zip(patterns, truth)]) > 0.95


def test_long_texts_that_repeat_themselves_have_little_variety():
    fresh = [f"word{i}" for i in range(5000)]
    far, near = fresh[:250] * 40, [w for at in range(0, 5000, 50) for w in fresh[at:at + 50] * 4]
    assert [quality.votes(" ".join(words))[2] for words in (far, near)] == ["-", "-"]
    assert quality.votes(" ".join(fresh))[2] == quality.votes(" ".join(fresh[:300]))[2] == "+"
    buckets = [quality.Features().of([" ".join(words)])[1][-1] for words in (far, fresh)]
    assert buckets == [quality._bucket("variety 1"), quality._bucket("variety 10")]


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(6)
    good = [(i, prose(rng, 80)) for i in range(60)]
    bad = [(100 + i, " | ".join(w + "###$$$" for w in prose(rng, 60).split())) for i in range(15)]
    bad += [(200 + i, (rng.choice(PLAIN) + " ") * 120) for i in range(10)] + [(300, None), (301, "")]
    docs = spark.createDataFrame([(*r, "x") for r in good + bad], "doc_id long, text string, votes_of string")
    rows = quality.score_quality(docs).collect()
    assert sum(r.keep for r in rows if r.doc_id < 100) >= 58
    assert sum(r.keep for r in rows if 100 <= r.doc_id < 300) <= 1
    assert len(rows) == len(good + bad) and rows[0].votes_of == "x"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts, toxic = labelled(120, 9)
    shared = " ".join(prose(random.Random(10), 60).split()[::-1])
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(200, texts[1]), (201, texts[1]), (202, "first part " + shared), (203, "second one " + shared),
             (204, "password = q8Zr5Tx1Lm"), (205, None), (206, "")]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, "en", "s", len(r[1] or ""), "own") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, toxicity string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(t)) for i, t in enumerate(toxic)] + [(5, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {i for i, t in enumerate(toxic) if t}


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    root, toxic = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.schema.names
        docs = stage(spark, docs, root).cache()
        assert docs.schema.names == columns and docs.where("toxicity = 'own'").count() == docs.count()
        held[name] = {r.doc_id: r for r in docs.collect()}
    assert len(toxic & held["toxicity"].keys()) <= 1 and len(held["toxicity"]) >= 94
    assert not {200, 201, 206} & held["near copies"].keys() and {1, 205} <= held["near copies"].keys()
    assert held["near copies"].keys() == held["secrets"].keys()
    assert held["repeated passages"][203].text.startswith("second one") and held["secrets"][203].n_chars < 20
    assert held["secrets"][204].text == "[secret]"


def test_unlike_texts_with_one_id_both_stay(spark):
    one, two = (prose(random.Random(seed), 80) for seed in (21, 22))
    docs = spark.createDataFrame([(7, one), (7, two[::-1]), (7, one), (8, one), (9, two[::-1])], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(kept) == sorted([(7, one), (7, two[::-1])])


def test_whole_pipeline_with_odd_and_empty_tables(spark, folder, tmp_path):
    root, _ = folder
    assert corpus_pipeline.run(spark, root).where("length > 0").count() > 90
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


ADDED = {
    "secrets": secrets.find_secrets, "pieces": pieces.encode_pieces, "fingerprint": simhash.fingerprints,
    "kept removed names marks applied": suffixes.remove_repeats, "votes label quality keep judged": quality.score_quality,
}


@pytest.mark.parametrize("names", ADDED)
def test_columns_named_like_added_ones_are_kept(spark, names):
    """What only the operator uses keeps its name; what it adds stands beside the caller's column."""
    shared = "one passage of more than fifty bytes that two documents share"
    docs = spark.createDataFrame([(1, shared), (2, shared), (3, None), (None, "")], "doc_id long, text string")
    given = docs.withColumns({name: F.lit("own") for name in names.split()})
    plain, found = ADDED[names](docs), ADDED[names](given)
    added = [c for c in plain.columns if c not in docs.columns]
    own = [f"{name}_given" if name in added else name for name in names.split()]
    assert found.columns == [*docs.columns, *own, *added]
    key = lambda r: str(r[0])
    assert sorted(found.select(*plain.columns).collect(), key=key) == sorted(plain.collect(), key=key)
    assert {tuple(r) for r in found.select(*own).collect()} == {("own",) * len(own)}


def test_rare_words_do_not_stay_in_a_scorer():
    scorer = lambda: toxicity.Scorer(toxicity.Evidence([], np.zeros(0)), toxicity.Network())
    used, text = scorer(), "a few words"
    used.scores([" ".join(f"{i:05x}" for i in range(110_000))])
    assert used.scores([text]) == scorer().scores([text]) and len(used.words) < 10
