"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary, and its inverse.

All ways to cut a word into pieces form a lattice. Forward filtering sums the
weights of the ways to reach each place; backward sampling then draws one way
from the end, each with its exact probability. The draws are hashes of the
row's key and the place in the text, so a row is always cut alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import Growing, Ragged, WordIndex, in_small_batches, making_room, spread

SPACE = "▁"  # how the vocabulary writes a space
MARKS = " \n.,"  # a word starts with each of these that no piece joins to the character before it
TINY = 1e-200
MOST_WORDS = 80_000  # whose ways a worker process remembers
WORDS_AT_ONCE = 4000  # whose ways are worked out side by side
CHARACTERS_AT_ONCE = 500_000


class Vocabulary:
    """Pieces with weights. A character without a piece becomes its UTF-8 bytes, which all have pieces."""

    def __init__(self, model_file: str, alpha: float) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                        or model.is_unused(i))]
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        # The model ranks its pieces by score; frequencies fall about as 1 / rank.
        ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
        weights = (np.arange(len(ranked)) + 10.0) ** -alpha
        self.pieces = {model.id_to_piece(i): (i, w) for i, w in zip(ranked, weights.tolist())}
        self.starts = self.word_starts()
        self.longest = max(map(len, self.pieces))
        # A tree of all beginnings of pieces: an edge leads from one, by a character, to the next.
        begun = {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        node = {beginning: i for i, beginning in enumerate(["", *sorted(begun)])}
        edges = sorted((node[b[:-1]] << 21 | ord(b[-1]), node[b]) for b in begun)
        self.edges, self.leads_to = np.array(edges, np.int64).T.copy()
        held = [self.pieces.get(beginning, (0, 0.0)) for beginning in node]
        self.node_piece, self.node_weight = np.array([i for i, _ in held], np.int32), np.array([w for _, w in held])
        self.texts = Ragged(np.uint8)
        spelled = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else b"" if model.is_control(i) or model.is_unknown(i)
                   else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.texts.append(np.frombuffer(b"".join(spelled), np.uint8), np.array([len(s) for s in spelled]))

    def word_starts(self) -> re.Pattern:
        """Where texts can be cut into words without parting the characters of any piece."""
        pairs = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        rules = []
        for mark in MARKS:
            joined = sorted(a for a, b in pairs if b == mark.replace(" ", SPACE))
            before = "".join(re.escape(a.replace(SPACE, " ")) for a in joined)
            rules.append(re.escape(mark) + (f"(?<![{before}]{re.escape(mark)})" if joined else ""))
        return re.compile(f"(?={'|'.join(rules)})")

    def last_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row i, column k: id and weight of the piece of k + 1 characters that ends with character i of all words.

        An id below zero is a character without a piece.
        """
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        # The space sign itself, in a text, is spelled in bytes.
        written = np.where(code == ord(" "), ord(SPACE), np.where(code == ord(SPACE), 0, code))
        lengths = np.array([len(w) for w in words])
        word_end = np.repeat(np.cumsum(lengths), lengths)
        ids, weights = np.zeros((len(code), self.longest), np.int32), np.zeros((len(code), self.longest))
        start, node = np.arange(len(code)), np.zeros(len(code), np.int64)
        for more in range(self.longest):
            inside = start + more < word_end[start]
            start, node = start[inside], node[inside]
            step = node << 21 | written[start + more]
            edge = np.minimum(np.searchsorted(self.edges, step), len(self.edges) - 1)
            found = self.edges[edge] == step
            start, node = start[found], self.leads_to[edge[found]]
            ids[start + more, more], weights[start + more, more] = self.node_piece[node], self.node_weight[node]
        bare = ~weights.any(axis=1)
        ids[bare, 0], weights[bare, 0] = -code[bare] - 1, 1e-6
        return ids, weights

    def lattices(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ways to end at each place of each word: their count, then each one's start, id and running probability.

        All words are filtered forwards side by side, one character at a time.
        """
        ids, weights = self.last_pieces(words)
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths) - lengths
        # Each word has a slot for its start and one after each character; slots before the first word stay 0.
        slot = first + np.arange(len(words)) + self.longest
        reach = np.zeros(int(lengths.sum()) + len(words) + self.longest)
        reach[slot] = 1.0
        back = np.arange(self.longest)
        longer = np.argsort(-lengths, kind="stable")
        left = np.searchsorted(-lengths[longer], -np.arange(int(lengths.max(initial=0))), side="left")
        for done, count in enumerate(left.tolist()):
            word = longer[:count]
            at, row = slot[word] + done, first[word] + done
            inside = back[:done + 1]  # longer pieces would start before the word
            weight = weights[row, :len(inside)]
            sums = np.cumsum(reach[at[:, None] - inside] * weight, axis=1)
            total = reach[at + 1] = sums[:, -1]
            weights[row, :len(inside)] = np.where(weight > 0, np.maximum(sums / total[:, None], TINY), 0)
            if (low := at[total < TINY]).size:  # long words: only ratios matter
                reach[low[:, None] + 1 - back] /= TINY
        place, shorter = np.nonzero(weights)
        offset = np.arange(len(ids)) - np.repeat(first, lengths)
        return (np.bincount(place, minlength=len(ids)), offset[place] - shorter, ids[place, shorter],
                weights[place, shorter])


@cache
def vocabulary(model_file: str, alpha: float) -> Vocabulary:
    """One for each worker process."""
    return Vocabulary(model_file, alpha)


@cache
def sampler(model_file: str, alpha: float, seed: int) -> Sampler:
    """One for each worker process, so that its tasks share the words they have learned."""
    return Sampler(vocabulary(model_file, alpha), seed)


def draws(keys: np.ndarray, places: np.ndarray, seed: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but a row's key and a place in its text."""
    x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class Sampler:
    """Cuts texts word by word; the lattice of each distinct word is built once."""

    def __init__(self, vocabulary: Vocabulary, seed: int) -> None:
        self.vocabulary, self.seed = vocabulary, seed
        self.first, self.lengths = (Growing(np.int64, room=2 * MOST_WORDS) for _ in range(2))  # a word's places in what follows
        self.begin = Growing(np.int64, room=16 * MOST_WORDS)  # a place's choices in what follows
        self.start, self.piece, self.upto = (Growing(kind, room=48 * MOST_WORDS) for kind in (np.int32, np.int32, np.float64))
        self.reset()

    def reset(self) -> None:
        self.words = WordIndex()
        for held in (self.first, self.lengths, self.start, self.piece, self.upto):
            held.refill(np.zeros(0, int))
        self.begin.refill(np.zeros(1, int))

    def forget_rare(self) -> None:
        """Keep the lattices of common words only; most words of a corpus occur once or twice."""
        kept = self.words.keep_common()
        if len(kept) > MOST_WORDS // 2:
            return self.reset()
        lengths = self.lengths.values[kept]
        places = spread(self.first.values[kept], lengths)
        counts = self.begin.values[places + 1] - self.begin.values[places]
        ways = spread(self.begin.values[places], counts)
        self.first.refill(np.cumsum(lengths) - lengths)
        self.lengths.refill(lengths)
        self.begin.refill(np.concatenate([[0], np.cumsum(counts)]))
        for held in (self.start, self.piece, self.upto):
            held.refill(held.values[ways])

    def learn(self) -> None:
        words, self.words.fresh = self.words.fresh, []
        for at in range(0, len(words), WORDS_AT_ONCE):
            fresh = words[at:at + WORDS_AT_ONCE]
            lengths = np.array([len(w) for w in fresh], np.int64)
            self.first.append(self.begin.size - 1 + np.cumsum(lengths) - lengths)
            self.lengths.append(lengths)
            counts, *ways = self.vocabulary.lattices(fresh)
            self.begin.append(self.start.size + np.cumsum(counts))
            for held, values in zip((self.start, self.piece, self.upto), ways):
                held.append(values)

    def encode(self, keys: np.ndarray, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > MOST_WORDS:
            self.forget_rare()
        split = [self.vocabulary.starts.split(" " + text)[1:] for text in texts]
        places = self.words.of([w for words in split for w in words])
        if self.words.fresh:
            self.learn()
        first, lengths, begin = self.first.values[places], self.lengths.values[places], self.begin.values
        start, piece, upto = self.start.values, self.piece.values, self.upto.values
        left = lengths.copy()
        before = np.cumsum(left) - left
        counts = np.array([len(words) for words in split], int)
        key = np.repeat(keys, counts)
        offset = before - before[np.repeat(np.cumsum(counts) - counts, counts)]
        word = np.arange(len(places))
        at, ids = [], []
        while len(word):
            step = first[word] + left[word] - 1
            low, high = begin[step], begin[step + 1] - 1
            draw = draws(key[word], offset[word] + left[word], self.seed)
            while (wide := low < high).any():  # the first choice whose running probability exceeds the draw
                middle = (low + high) // 2
                above = upto[middle] > draw
                high = np.where(wide & above, middle, high)
                low = np.where(wide & ~above, middle + 1, low)
            left[word] = start[low]
            at.append(before[word] + start[low])
            ids.append(piece[low])
            word = word[left[word] > 0]
        at, ids = np.concatenate(at or [np.zeros(0, int)]), np.concatenate(ids or [np.zeros(0, int)])
        order = np.argsort(at)
        at, ids = at[order], ids[order]
        ends = np.cumsum(np.add.reduceat(lengths, np.cumsum(counts) - counts)) if len(counts) else counts
        ids, upto = self.spell(ids)
        return np.split(ids, upto[np.searchsorted(at, ends[:-1])]) if len(counts) else []

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with the bytes of each character that has no piece, and how many stand before each old place."""
        characters, which = np.unique(ids[ids < 0], return_inverse=True)
        spelled = [[self.vocabulary.byte_ids[b] for b in chr(-x - 1).encode()] for x in characters.tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[ids < 0] = np.array([len(s) for s in spelled], np.int64)[which]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        out = np.repeat(ids, lengths)
        out[out < 0] = [i for at in which.tolist() for i in spelled[at]]
        return out.astype("<u4"), upto


def _model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | None = None, alpha: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text as little-endian unsigned 32-bit numbers.

    A larger ``alpha`` favours frequent pieces. The same doc_id and text always
    give the same pieces, in any batch or partition. A null text has null
    pieces; an empty one has the piece of the space that precedes every text.
    Every way to cut the text into pieces of the vocabulary can be drawn.
    A column ``pieces`` of ``docs`` is returned as ``pieces_given``.
    """
    model_file = _model(model_file)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        held = sampler(model_file, alpha, seed)
        for keys, texts in batches:
            found, whole = [], texts.fillna("")
            for _, some in whole.groupby(whole.str.len().cumsum() // CHARACTERS_AT_ONCE):
                found += held.encode(keys[some.index].to_numpy(), some.tolist())
            yield pd.Series([None if text is None else ids.tobytes() for text, ids in zip(texts, found)], dtype=object)

    return making_room(in_small_batches(docs), "pieces").withColumn("pieces", encoded(F.xxhash64("doc_id"), "text"))


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, exactly the text that ``pieces`` came from; an earlier ``decoded`` becomes ``decoded_given``."""
    model_file = _model(model_file)

    @F.pandas_udf("string")
    def decoded(pieces: pd.Series) -> pd.Series:
        texts = vocabulary(model_file, 1.0).texts
        spelled = lambda ids: texts.take(np.frombuffer(ids, "<u4").astype(np.int64))[0].tobytes()[1:].decode()
        return pd.Series([None if ids is None else spelled(ids) for ids in pieces], dtype=object)

    return making_room(encoded, "decoded").withColumn("decoded", decoded("pieces"))
