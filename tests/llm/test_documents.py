"""Operators on single documents: secrets, shards, packing, pieces, fingerprints.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time
import zlib

import numpy as np
import pytest

from tickerflow.llm import imatch, packing, pieces, secrets, sharding
from tickerflow.llm.common import held, release

FAKE_KEY = "AKIA" + "Z7Q2M4X9K1P8L3R6"
FAKE_HEX = "9f3a61c07be2d4850a1b6c7d8e9f0123"
TEXTS = [
    None, "", " ", "plain words only", f'token = "{FAKE_HEX}" and more', f"key {FAKE_KEY} end", "secret=ab1",
    "naïve façade 🙂\nnew  line\ttab ▁ sign \x00 \x1c end ", "word " * 3000, "x" * 5000, "plain words only",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, and columns named like those that operators add."""
    rows = [(i, t, "b", 7) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "b", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, slot int").repartition(3).cache()


def test_fixed_patterns_follow_their_definition():
    text = f"Token: secret: abcdefgh PASSWORD='hunter2x' apikey=short {FAKE_KEY} {FAKE_HEX} deadbeef"
    found = secrets.secret_spans(text)
    base = [(s["kind"], s["start"], s["end"]) for s in found if s["kind"] != "novel"]
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    expected = [("assign", *m.span()) for m in assigned.finditer(text) if len(m[2]) >= 6]
    expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert base == sorted(expected, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_novelty_tells_random_strings_from_identifiers():
    random = "the credential is qX7vR2pL9zK4mB1w for now"
    known = "the credential is get_refresh_token2 for now"
    assert [s["kind"] for s in secrets.secret_spans(random)] == ["novel"]
    assert secrets.secret_spans(known) == []
    assert secrets.secret_spans(None) == secrets.secret_spans("") == []


@pytest.mark.parametrize("key", ["qXvRpLzKmBwTgHsYdN", "wqzkvjxhpfgmbtrd", "tR#9$kW!2m&Zx@7q", "7#qV,2$xL;9!mK"])  # made up
def test_any_string_that_compresses_badly_is_a_secret(key):
    assert secrets.redact(f"the credential is ({key}), for now", "*") == "the credential is (*), for now"
    assert secrets.redact(f"password=abcdef{key} for now", "*") in ("* for now", "** for now")
    plain = "the credential is recommended for international organizations, \u043f\u0440\u0435\u0434\u043f\u0440\u0438\u044f\u0442\u0438\u044f\u043c\u0438 too"
    assert secrets.redact(plain, "*") == plain


def test_redaction_masks_secrets_and_keeps_all_else(docs):
    rows = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert rows[4].text == '[secret]" and more' and rows[5].text == "key [secret] end"
    assert all(rows[i].text == t for i, t in enumerate(TEXTS) if i not in (4, 5))
    assert rows[4].bucket == "b" and secrets.redact_secrets(docs).count() == docs.count()


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_shards_hold_every_row_once_in_even_numbers(spark, docs, tmp_path, shards):
    docs.write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    rows = sharding.shuffle_into_shards(stored, f"{tmp_path}/shards", shards, bucket_bytes=6000).collect()
    count = [sorted(r.slot for r in rows if r.shard == s) for s in range(shards)]
    assert all(slots == list(range(len(slots))) for slots in count)
    assert max(map(len, count)) - min(map(len, count)) <= 1
    assert sorted(repr(r.row) for r in rows) == sorted(repr(r) for r in stored.collect())


def test_shuffled_order_is_not_the_input_order(spark, tmp_path):
    spark.range(2000).selectExpr("id AS doc_id", "'t' AS text").coalesce(1).write.parquet(f"{tmp_path}/docs")
    rows = sharding.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", 2).collect()
    order = [r.row.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(2000))[0, 1]) < 0.1


def test_packed_pieces_are_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed = packing.pack_documents(docs, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    filled = packed.groupby("sequence_id")["length"]
    assert filled.sum().max() <= 256
    assert (packed["offset"] == filled.cumsum() - packed["length"]).all()
    for i, text in enumerate(TEXTS):
        if i != 3:  # that row is there twice
            own = packed[packed["doc_id"] == i].sort_values("start")
            ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
            assert (own["doc_tokens"] == len(ids)).all()


def test_words_get_the_ids_that_they_have_in_the_whole_text():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    texts = ["\u09b9\u09df, \u09b9\u09df.", "\u092a\u0922\u093c, \u092a\u095c. end", "\u03a3 \u09b9\u09df,", "cafe\u0301, Caf\u00e9.",
             "H\u0331, T\u0308.", "one <|ENDOFTEXT|> two", "<|endoftext|>", "a<|StartOfText|>, b", "<|endoftext|>\u0338 c"]
    ids, counts = encoder.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1], text


def test_words_keep_their_ids_while_rare_ones_are_forgotten():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, most_words=8)
    for i in range(6):
        for text in (f"common, word{i} and common. {i}.", f"word{i}, word{i}. other{i} , .. a.", ""):
            ids, counts = encoder.encode([text, text])
            assert ids.tolist() == 2 * (encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]), text
            assert counts.sum() == len(ids) and len(encoder.words) < 24


def test_a_worker_holds_what_one_operator_needs():
    made = [held(list, "ab"), held(list, "ab"), held(dict), held(list, "ab")]
    assert made[0] is made[1] and made[1] is not made[3]
    release()
    assert held(list, "ab") is not made[3]


def test_cuts_fill_their_share_of_a_bin():
    for tokens in range(1, 5000):
        lengths = packing.cut_lengths(tokens, 2048, 32)
        assert sum(lengths) == tokens
        assert all(2048 // (2048 // n) - n <= 32 for n in lengths)


def test_pieces_decode_to_the_text_and_repeat_exactly(docs):
    encoded = pieces.encode_pieces(docs)
    rows = pieces.decode_pieces(encoded).collect()
    assert all(r.decoded == r.text for r in rows)
    again = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs.coalesce(1)).collect()}
    assert all(again[r.doc_id] == r.pieces for r in rows)
    other = {r.doc_id: r.pieces for r in pieces.encode_pieces(docs, seed=2).collect()}
    assert other[8] != again[8]


@pytest.mark.parametrize("word", ["▁then", "▁▁▁▁▁a", "▁x_.", "▁a²."])
def test_sampled_segmentations_have_their_exact_probability(word):
    model = pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    assert "▁" * 16 in model.pieces

    def ways(start: int) -> list[tuple[tuple, float]]:
        if start == len(word):
            return [((), 1.0)]
        return [((model.pieces[word[start:end]][0], *rest), model.pieces[word[start:end]][1] * weight)
                for end in range(start + 1, len(word) + 1) if word[start:end] in model.pieces
                for rest, weight in ways(end)]

    expected, sampler, n = dict(ways(0)), pieces.Sampler(model, 1), 20_000
    total = sum(expected.values())
    drawn = [tuple(ids.tolist()) for ids in sampler.encode(np.arange(n), [word[1:].replace("▁", " ")] * n)]
    for way, weight in expected.items():
        share = weight / total
        assert abs(drawn.count(way) / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-4


def test_rare_words_do_not_stay_in_memory():
    model = pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1.0)
    sampler, key, text = pieces.Sampler(model, 1), np.zeros(1, int), "a few words, one of them 00001 again"
    sampler.encode(key, [" ".join(f"{i:05x}" for i in range(100_000))])
    cut = sampler.encode(key, [text])[0]
    assert len(sampler.words) < 20 and sampler.start.size < 1000
    assert cut.tolist() == pieces.Sampler(model, 1).encode(key, [text])[0].tolist()


def test_lexicon_holds_exactly_the_terms_in_the_band(spark):
    rows = [(i, " ".join(["all", *["half"] * (i % 2), *["rare"] * (i == 0), f"own{i}"])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert imatch.term_lexicon(docs, 0.1, 0.6) == ["half"]


def test_only_the_lexicon_comes_to_the_driver(spark, monkeypatch):
    rows = [(i, " ".join(["half"] * (i % 2) + [f"own{i}-{k}" for k in range(50)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    kind, fetched = type(docs), []
    collect = kind.collect
    monkeypatch.setattr(kind, "collect", lambda self: fetched.append(collect(self)) or fetched[-1])
    assert imatch.term_lexicon(docs, 0.1, 0.6) == ["half"]
    assert sum(map(len, fetched)) <= 2


def test_edited_texts_take_the_next_documents_beginning(spark):
    texts = {1: "aaaa bbbb", 2: None, 5: "cc dd ee", 9: "long text here", 12: "", 30: "z"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = sorted(texts, reverse=True)
    for ranges in (1, 4):
        rows = {r.doc_id: r for r in imatch.compare_edited(docs, ranges).collect()}
        assert len(rows) == len(texts)
        for own, following in zip(order, order[1:] + order[:1]):
            a, b = texts[own] or "", texts[following] or ""
            edited = a[:len(a) - len(a) // 2] + b[:len(a) // 2]
            import hashlib
            assert rows[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert rows[own].n_chars == len(a)


def test_fingerprints_ignore_order_and_tell_texts_apart():
    printer = imatch.Fingerprinter(["one", "two", "three", "four"])
    a, b, c = (printer.hashes(t) for t in ("one two other three", "Three two one one", "four"))
    assert (a == b).all() and imatch.likeness(a[None], b[None])[0] == 1
    assert imatch.likeness(a[None], c[None])[0] < 0.2
    assert not (printer.hashes("unknown words") == printer.hashes("other words")).all()
    assert not printer.hashes(None).any()


def test_crc_of_pieces_is_over_little_endian_ids(docs):
    row = packing.pack_documents(docs).where("doc_id = 1").first()
    assert bytes(row.ids) == b"\x01\x00\x00\x00" and zlib.crc32(row.ids) == 0x99F8B879


def test_secrets_on_both_sides_of_a_word_and_in_linear_time():
    # The strings are made up for the test.
    for text in ("my key qX7vR2pL9zK4mB1w is the api token", "the token is qX7vR2pL9zK4mB1w", "token: xK9#vQ2p"):
        spans = [text[s["start"]:s["end"]] for s in secrets.secret_spans(text) if s["kind"] == "novel"]
        assert spans and all(len(s) >= 8 for s in spans), text
    assert secrets.secret_spans("please keep the token here and go on") == []
    begun = time.process_time()
    for text in ("the token is here " * 200_000, "token" * 400_000, "token is " + "a" * 2_000_000):
        secrets.secret_spans(text)
    assert time.process_time() - begun < 60
