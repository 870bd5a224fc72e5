"""Spelling variants, against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tickerflow.llm.spellings import SuffixIndex, group_spellings, letter_runs


def one_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected_groups(counts: dict[str, int], dominance: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= dominance * counts[word] else None
    result = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return result


def made_up_words(rng: random.Random) -> Counter:
    """Words of few letters, so that many are near each other, with one very common beginning."""
    counts = Counter()
    for _ in range(60):
        word = rng.choice(["aaa", "abc", ""]) + "".join(rng.choice("abé") for _ in range(rng.randrange(3, 9)))
        for _ in range(6):
            at = rng.randrange(len(word))
            edited = word[:at] + rng.choice(["", "a", "b", "c" + word[at]]) + word[at + 1:]
            counts[edited] += rng.choice([1, 5, 6, 30, 200])
        counts[word] += 40
    return counts


@pytest.mark.parametrize("slice_words", [5, 40, 200_000])
def test_groups_match_brute_force(spark, slice_words):
    counts = made_up_words(random.Random(slice_words))
    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = group_spellings(spark.createDataFrame(rows, "word string, root int"), slice_words=slice_words).collect()
    expected = expected_groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_index_finds_each_near_word_once():
    words = sorted({"".join(random.Random(i).choice("ab") for _ in range(5 + i % 3)) for i in range(200)})
    asked = words[::3] + ["zzzzz", "aazaa"]
    who, what = SuffixIndex(words).one_error(asked, np.array([len(w) // 2 for w in asked]))
    expected = [(a, w) for a in asked for w in words if one_apart(a, w)
                and w.endswith(a[len(a) - len(a) // 2:]) and one_apart(a[:len(a) - len(a) // 2], w[:len(w) - len(a) // 2])]
    assert sorted((asked[i], words[j]) for i, j in zip(who, what)) == sorted(expected)


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Größe, ÉTÉ x9yāz"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["größe", "ÉtÉ", "x", "y", "z"]
    assert group_spellings(letter_runs(docs.limit(0))).count() == 0


def test_many_words_are_looked_up_in_turns(monkeypatch):
    """All errors of all words at once would fill a task's memory."""
    words = sorted({word for word in made_up_words(random.Random(7)) if len(word) >= 6})
    index, halves = SuffixIndex(sorted(words, key=lambda w: w[::-1])), np.array([len(word) // 2 for word in words])
    whole, sizes = index.one_error(words, halves), []
    one_error = SuffixIndex.one_error
    monkeypatch.setattr(SuffixIndex, "one_error", lambda self, some, exact: sizes.append(len(some)) or one_error(self, some, exact))
    in_turns = index.one_error_in_turns(words, halves, at_once=10)
    assert set(zip(*in_turns)) == set(zip(*whole)) and len(in_turns[0]) == len(whole[0]) > 0
    assert max(sizes) == 10 and sum(sizes) == len(words)
