"""Harmonic packing of tokenised documents into training sequences.

With sequences of C tokens, class j holds pieces whose lengths are at most
C / j and more than C / (j + 1); a bin of class j takes exactly j pieces.
Documents may be cut, so each is cut where it fills its classes well.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import Ragged, WordIndex, held, in_small_batches

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# Texts with these go to the tokenizer whole: str.split() takes the first four for
# white space, and str.lower() treats the last two by their surroundings.
TAKEN_WHOLE = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ")


class WordEncoder:
    """Token ids of whole texts, with each distinct word passed to the tokenizer once.

    The tokenizer composes characters (NFC), lowers letters, drops white space,
    never joins characters across it, and parts a stop or comma from the letter
    before it. So a text's ids are those of its words, end to end. Special tokens
    count only as they are written, so texts with one in any case stay whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int, most_words: int = 300_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; waiting threads would only burn others
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content for token in added.values()]
        self.mark_id, self.mark = next((i, token.content) for i, token in added.items() if token.special)
        self.end_id, self.most_words = end_id, most_words
        self.reset()

    def reset(self) -> None:
        self.words, self.ids = WordIndex(), Ragged(np.uint32)
        self.words[""] = 0  # stands for the end of a document
        self.ids.append(np.array([self.end_id], np.uint32), np.array([1]))

    def forget_rare(self) -> None:
        """Keep the ids of common words only; most words of a corpus occur once or twice."""
        kept = self.words.keep_common()
        if len(kept) > self.most_words // 2 or self.words.get("") != 0:
            return self.reset()
        ids, lengths = self.ids.take(kept)
        self.ids = Ragged(np.uint32)
        self.ids.append(ids, lengths)

    def split(self, text: str) -> list[str]:
        """The text's words, composed and lowered, or the text itself where its words could get other ids."""
        lowered = normalize("NFC", text).lower()
        whole = (any(c in text for c in TAKEN_WHOLE)
                 or any(token in text or token.lower() in lowered for token in self.special)
                 or not is_normalized("NFC", lowered))  # the tokenizer would compose a lowered word once more
        return [text] if whole else lowered.split()

    def learn(self) -> None:
        """Store the ids of new words. A word with a stop takes those of its letters, if these are known as a word."""
        fresh, self.words.fresh = self.words.fresh, []
        before = len(self.words) - len(fresh)
        parted = np.array([w[-1] in ",." and w[-2:-1].isalpha() and is_normalized("NFC", w) for w in fresh])
        parts = WordIndex()
        rows = parts.of([part for word, two in zip(fresh, parted.tolist())
                         for part in ((word[:-1], word[-1]) if two else (word,))])
        at = np.array([self.words.get(part, before) for part in parts])
        known, ids = at < before, Ragged(np.uint32)
        ids.append(*self.ids.take(at[known]))
        new = [part for part, old in zip(parts, known.tolist()) if not old]
        for start in range(0, len(new), 10_000):
            ids.append(*self.encode_apart(new[start:start + 10_000]))
        place = np.where(known, np.cumsum(known), known.sum() + np.cumsum(~known)) - 1
        found, lengths = ids.take(place[rows])
        self.ids.append(found, np.add.reduceat(lengths, np.cumsum(parted + 1) - parted - 1))

    def encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the count for each.

        Most words go to the tokenizer by the hundred, with a special token after
        each; those that hold one themselves, as whole texts may, go alone.
        """
        if any(token in word for word in words for token in self.special):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])
        joined = [self.mark.join([*words[at:at + 100], ""]) for at in range(0, len(words), 100)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for x in found for i in x.ids], np.uint32)
        ends = np.flatnonzero(ids == self.mark_id)
        return ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by the end id, and the count for each text."""
        if len(self.words) > self.most_words:
            self.forget_rare()
        split = [self.split(text) for text in texts]
        for words in split:
            words.append("")
        index = self.words.of([word for words in split for word in words])
        if self.words.fresh:
            self.learn()
        ids, lengths = self.ids.take(index)
        ends = np.cumsum([len(words) for words in split]) - 1
        return ids, np.diff(np.cumsum(lengths)[ends], prepend=0)


def cut_lengths(tokens: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of one document.

    Whole sequences come first. What remains is one piece if it wastes at most
    ``slack`` tokens of its share of a bin; otherwise the largest share that it
    fills is cut off, and so on.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // (capacity // rest)
        piece = rest if share - rest <= slack else capacity // (capacity // rest + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class Bins:
    """The open bin of each class in one task; closed bins leave as rows."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        share = self.capacity // piece[2]
        held = self.open[share]
        held.append(piece)
        if len(held) == share:
            self.close(self.open.pop(share))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Put the pieces of unfilled bins end to end, cut at the capacity."""
        held, room = [], self.capacity
        for share in sorted(self.open):
            for doc_id, start, length, ids, total in self.open[share]:
                while length:
                    part = min(length, room)
                    held.append((doc_id, start, part, ids[:4 * part], total))
                    start, length, ids, room = start + part, length - part, ids[4 * part:], room - part
                    if not room:
                        self.close(held)
                        held, room = [], self.capacity
        if held:
            self.close(held)
        self.open.clear()

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
                   slack: int = 32) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` tokens.

    A document's ids are its text's ids followed by ``end_id``; a null or empty
    text is that id alone. Each task tokenises its own part of the input and
    fills its own bins, so there is no shuffle and memory holds one batch and
    one open bin for each class. Bins still open at a task's end are joined, so
    a task leaves one part-filled sequence.

    One row for each piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, and ``offset`` in the sequence. Repeated rows are packed
    as often as they occur.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, bins = held(WordEncoder, tokenizer_file, end_id), None  # tasks share the words they have learned
        for batch in batches:
            if bins is None and len(batch):
                bins = Bins(capacity, int(batch["task"].iloc[0]) << 33)
            for at in range(0, len(batch), 250):
                part = batch.iloc[at:at + 250]
                ids, counts = encoder.encode(part["text"].tolist())
                data, begin = ids.astype("<u4").tobytes(), 0
                for doc_id, count in zip(part["doc_id"].tolist(), counts.tolist()):
                    start = 0
                    for length in cut_lengths(count, capacity, slack):
                        at_byte = 4 * (begin + start)
                        bins.add((doc_id, start, length, data[at_byte:at_byte + 4 * length], count))
                        start += length
                    begin += count
                yield bins.take()
        if bins is not None:
            bins.finish()
            yield bins.take()

    rows = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("task"))
    return rows.mapInPandas(pack, PIECES)
