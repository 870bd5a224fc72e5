"""Benchmark passages in documents, against a search of every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from tickerflow.llm.decontamination import find_benchmark_passages


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def searched(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        sought = words(item_text)
        for first in range(max(1, len(sought) - window + 1)) if sought else ():
            part = sought[first:first + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found |= {item} - {None}
    return len(own), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("part", [60, 500_000])
def test_finds_what_a_search_of_every_window_finds(spark, part):
    rng = random.Random(5)
    make = lambda n: [rng.choice(["the", "of", "und", "État", "東京", "x9", "la", f"rare{rng.randrange(9)}"])
                      for _ in range(n)]
    items = [(i, " ".join(make(rng.choice([1, 2, 3, 9, 10, 11, 30])))) for i in range(100, 112)]
    items += [(100, "Said twice under one id, in other words."), (None, "an item without any id at all"), (7, None),
              (8, "?!"), (9, items[3][1]), (10, "the the the the the the the the the the the the")]
    docs = [(None, "AN ITEM: without any-id at_all"), (1, None), (2, ""), (3, "..."), (4, "the " * 40)]
    for i in range(5, 60):
        text = make(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            part_of = words(rng.choice(items)[1])
            cut = rng.randrange(3)
            text[rng.randrange(len(text) + 1):0] = part_of[cut:]
        docs.append((i, ", ".join(text).upper() if i % 3 else "\n".join(text)))
    docs += [docs[20], (20, "the same id for another text")]
    extra = [(*row, "kept", 1) for row in docs]
    found = find_benchmark_passages(spark.createDataFrame(extra, "doc_id long, text string, items string, at int"),
                                    spark.createDataFrame(items, "item_id long, text string"), part_windows=part)
    expected = sorted(((d, *searched(t, items)) for d, t in docs), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr) == expected
    assert sum(row[2] > 0 for row in expected) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
