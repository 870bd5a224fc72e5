"""Lexicon scoring against a plain-Python statement of the rules, on random texts."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tickerflow.functions import text as X

# A small lexicon made up for the test (negators have polarity and valence 0).
LEXICON = [("gain", 0.6, 2.1, False), ("loss", -0.7, -2.4, False), ("strong", 0.4, 1.5, False),
           ("weak", -0.3, -1.2, False), ("not", 0.0, 0.0, True), ("won't", 0.0, 0.0, True)]
WORDS = ["gain", "loss", "strong", "weak", "not", "won't", "the", "of", "GAIN", "Not", "x2", "café"]
SEPARATORS = [" ", ", ", "! ", "  ", " - ", " "]


def python_scores(text: str) -> tuple[float, float]:
    lex = {t: (p, v, n) for t, p, v, n in LEXICON}
    tokens = re.findall(r"[\w']+", text.lower())
    tokens = [t.replace("_", "") for t in tokens if t.replace("_", "")]
    pol, val, n = 0.0, 0.0, 0
    for i, t in enumerate(tokens):
        if t not in lex or lex[t][2]:
            continue
        prev_neg = i > 0 and tokens[i - 1] in lex and lex[tokens[i - 1]][2]
        near_neg = any(tokens[j] in lex and lex[tokens[j]][2] for j in range(max(0, i - 3), i))
        pol += lex[t][0] * (-0.5 if prev_neg else 1.0)
        val += lex[t][1] * (-0.74 if near_neg else 1.0)
        n += 1
    if n == 0:
        return 0.0, 0.0
    return pol / n, val / math.sqrt(val * val + 15)


texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=12).map(
    lambda parts: "".join(w + s for w, s in parts))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=20, max_size=40))
def test_fold_matches_rules(spark, batch):
    lex = spark.createDataFrame(LEXICON, "token string, polarity double, valence double, is_negator boolean")
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = X.score_text(df, X.text_scores(df, lex), "t", polarity="p", compound="c").collect()
    for row in got:
        p, c = python_scores(row["t"])
        assert -1 <= row["p"] <= 1 and -1 < row["c"] < 1
        assert math.isclose(row["p"], p, abs_tol=1e-12), row["t"]
        assert math.isclose(row["c"], c, abs_tol=1e-12), row["t"]
    shouted = df.selectExpr("upper(t) AS t")
    upper = X.score_text(shouted, X.text_scores(shouted, lex), "t", polarity="p").collect()
    assert sorted(r["p"] for r in upper) == sorted(r["p"] for r in got)
