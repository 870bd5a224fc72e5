"""Operators that compare documents or vectors, against brute force on small inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tickerflow.llm import embeddings, simhash, suffixes
from tickerflow.llm.components import connected_components


def components_of(nodes: list, linked) -> dict:
    """The smallest node that links lead to, for each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loose_ends(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)] + [(3, 229)]
    links = chain + star + [(500, 500), (900, 800), (800, 900), (None, 4)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(100, 161))
    assert all(found[i] == 3 for i in (3, 7, *range(200, 230)))
    assert found[900] == found[800] == 800 and 500 not in found


def plain_simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r " else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_plain_definition():
    for text in (None, "", " \n", "One", "one TWO", "A b c d e\x0bf", "É é x y z É é", "la " * 50):
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == plain_simhash(text)


@pytest.mark.parametrize("largest_group", [3, 4096])
def test_links_connect_what_brute_force_connects(spark, largest_group):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for start in list(prints)[:6]:
        for _ in range(12):
            prints.add(start ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints |= {(1 << i) for i in range(64)} | {0}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2, largest_group)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = components_of(signed, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 2)
    assert {p: found.get(p, p) for p in signed} == expected


def test_near_copies_of_odd_texts(spark):
    rows = [(5, None), (2, ""), (9, " "), (4, "a b c d"), (4, "a b c d"), (8, "A  b\nc D"), (11, "other words here")]
    groups = {(r.doc_id, r.component_id) for r in
              simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {(5, 2), (2, 2), (9, 2), (4, 4), (8, 4), (11, 11)}


def test_repeated_strings_are_cut_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "STRINGS_AT_ONCE", 300)
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdeé ") for _ in range(n)) for n in (45, 49, 50, 51, 80, 200)]
    texts = []
    for i in range(60):
        own = ["".join(rng.choice("xyzw vü") for _ in range(rng.randrange(60))) for _ in range(3)]
        texts.append((i * 3, own[0] + rng.choice(passages) + own[1] + rng.choice(passages)[rng.randrange(30):] + own[2]))
    texts += [(1000, texts[7][1]), (1001, texts[7][1] + "!"), (1002, None), (1003, ""), (1004, "ab" * 200),
              (1005, "ab" * 30), (1006, passages[2]), (1006, passages[2]), (None, passages[5])]
    first: dict[bytes, int] = {}
    for key, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 49) if key is not None else ():
            first[data[at:at + 50]] = min(key, first.get(data[at:at + 50], key))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    for bucket_bytes in (1 << 24, 2000):
        rows = suffixes.remove_repeats(docs, bucket_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            data = (r.text or "").encode()
            gone = np.zeros(len(data), bool)
            for at in range(len(data) - 49) if r.doc_id is not None else ():
                if first[data[at:at + 50]] < r.doc_id:
                    gone[at:at + 50] = True
            assert bytes(r.kept) == bytes(b for b, g in zip(data, gone) if not g)
            assert sum(s.end - s.start for s in r.removed) == gone.sum()


def test_strings_are_sorted_by_all_their_bytes():
    """Strings that differ early, late or not at all."""
    rng = random.Random(8)
    ends = ["".join(rng.choice("ab") for _ in range(3)) for _ in range(200)]
    strings = [(rng.choice("ab") * 30 + end.rjust(20, "c")).encode() for end in ends]
    order, first = suffixes.multikey_order(suffixes.Strings(b"".join(strings)), np.arange(200) * 50)
    found = [strings[i] for i in order]
    assert found == sorted(strings) and len(first) == len(set(strings))
    assert all(i == 0 or found[i] != found[i - 1] for i in first)


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group in range(12):
        centre = draw.normal(size=64)
        rows += [(len(rows) + i, (centre + draw.normal(size=64) * 0.1).tolist(), group % 3) for i in range(6)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], 0), (102, rows[0][1], 1), (103, rows[0][1], None),
             (104, None, 0), (105, [0.0] * 64, 0), (106, [float("nan")] * 64, 0), (107, [], 0),
             (108, [None] * 64, 0), (109, [2.0 * x for x in rows[0][1]], 0), (110, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v), lab) for i, v, lab in rows
              if lab is not None and i not in (104, 105, 106, 107, 108)}

    def linked(a: int, b: int) -> bool:
        if a not in usable or b not in usable or usable[a][1] != usable[b][1]:
            return False
        (x, _), (y, _) = usable[a], usable[b]
        return len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    ids = sorted(found)
    assert ids == [r[0] for r in rows]
    expected = components_of(ids, linked)
    for i in ids:
        assert found[i].n_links == sum(linked(i, j) for j in ids if j != i)
        assert found[i].component_id == expected[i] and found[i].kept == (expected[i] == i)


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    draw = np.random.default_rng(3)
    centre = draw.normal(size=16)
    rows = [(i, (centre + draw.normal(size=16) * 0.01).tolist(), 1) for i in range(40)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(39, 0)}
