"""Groups of spelling variants: words one letter apart, found by a suffix index read from both ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import spread, stored, whole_groups

LETTERS = r"[A-Za-zÀ-ÿ]"
FOUND = "word string, n_near long, form_n long, form string"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each maximal run of Latin letters in ``docs`` (doc_id, text), A-Z in lower case."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.array_remove(F.split(lowered, LETTERS.replace("[", "[^", 1) + "+"), "")
    return docs.select("doc_id", F.explode(runs).alias("word"))


def group_spellings(words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5,
                    slice_words: int = 200_000) -> DataFrame:
    """Frequent words of ``words`` (a row for each occurrence of a ``word``) with their commoner spelling.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. Of such a pair, the left or the right half of the one is
    also the beginning or the end of the other. So the vocabulary is dealt out
    by halves, and each slice searches its own suffix index: one half exactly,
    then across the other with one error. A half that more than
    ``slice_words`` words share is dealt over several slices, and each of them
    is asked about all words with that half.

    Returns ``word, form, root, n, n_near, form_n`` for each word with at least
    ``min_length`` letters and ``min_count`` occurrences (``n``). ``form`` is
    its commonest near word (ties: the first in code-point order) if that
    occurs at least ``dominance`` times as often, else null; ``root`` is where
    forms lead to in the end. Null words count for nothing; other columns are
    ignored; an empty table has no words.
    """
    long_enough = F.char_length("word") >= min_length
    counted = (words.where(long_enough).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count))
    vocabulary = stored(counted, "vocabulary")
    slices = dealt_by_halves(vocabulary, slice_words)
    near = slices.mapInPandas(lambda frames: near_words(frames, slice_words), FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"))).alias("best")
    chosen = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    form_n = -F.col("best.order")
    leads = form_n >= F.col("n") * dominance
    judged = stored(vocabulary.join(chosen, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, form_n).alias("form_n")), "forms")
    roots = follow(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(steps: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by its own root, until none has one. Steps form no circle."""
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps


def dealt_by_halves(vocabulary: DataFrame, slice_words: int) -> DataFrame:
    """The vocabulary in slices, each sorted by ``side, half, part``: what a slice holds and what it is asked.

    A word is held under each half by which a word of the same length, or of
    one letter more or less, may look for it; it asks under its own halves.
    """
    size = F.char_length("word")
    left = [F.floor((size + by) / 2).cast("int") for by in (-1, 0, 1)]
    right = [F.floor((size + by) / 2).cast("int") for by in (0, 1, 2)]
    key = lambda side, length: F.struct(
        F.lit(side).alias("side"), (F.left("word", length) if side == "left" else F.right("word", length)).alias("half"),
        (length == (left if side == "left" else right)[1]).alias("asks"))
    halves = F.array_distinct(F.array(*[key("left", n) for n in left], *[key("right", n) for n in right]))
    keyed = vocabulary.select("word", "n", F.explode(halves).alias("key")).select("word", "n", "key.*")
    shared = keyed.groupBy("side", "half").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
    parts = shared.select("side", "half", F.ceil(F.col("words") / slice_words).cast("int").alias("parts"))
    placed = keyed.join(parts, ["side", "half"]).withColumn("draw", F.xxhash64("word"))
    own = F.pmod("draw", "parts").cast("int")
    part = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    return (placed.select("side", "half", F.explode(part).alias("part"), "parts", "word", "n", "draw", "asks")
            .repartition("side", "half", "part").sortWithinPartitions("side", "half", "part"))


def near_words(frames: Iterator[pd.DataFrame], slice_words: int) -> Iterator[pd.DataFrame]:
    """For each word asked about: its near words in the slice, counted, and the commonest of them."""
    for frame in whole_groups(frames, ["side", "half", "part"], slice_words):
        for side, rows in frame.groupby("side"):
            held = rows[rows["draw"] % rows["parts"] == rows["part"]].drop_duplicates("word")
            asked = rows[rows["asks"]]
            if held.empty or asked.empty:
                continue
            turned = (lambda word: word[::-1]) if side == "left" else (lambda word: word)
            held = held.assign(read=held["word"].map(turned)).sort_values("read")
            halves = asked["half"].str.len().to_numpy()
            who, what = SuffixIndex(held["read"].tolist()).one_error_in_turns(asked["word"].map(turned).tolist(), halves)
            parts, part = asked["parts"].to_numpy()[who], asked["part"].to_numpy()[who]
            here = held["draw"].to_numpy()[what] % parts == part  # other parts of the half may lie in this slice too
            who, what = who[here], what[here]
            found = pd.DataFrame({"word": asked["word"].to_numpy()[who], "form": held["word"].to_numpy()[what],
                                  "form_n": held["n"].to_numpy()[what]})
            if side == "right":  # those with the same left half too are found from the left
                kept = [not form.startswith(word[:len(word) // 2]) for word, form in zip(found["word"], found["form"])]
                found = found[np.array(kept, bool)]
            found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
            first = found.drop_duplicates("word")
            yield first.assign(n_near=found.groupby("word").size().to_numpy())[["word", "n_near", "form_n", "form"]]


class SuffixIndex:
    """Sorted suffixes of ``words``, which are sorted, distinct and end with a mark; each is read from its end.

    All suffixes that begin with the same letters have neighbouring ranks. The
    letter before each suffix leads from such an interval to that of the next
    longer suffixes.
    """

    def __init__(self, words: list[str]) -> None:
        letters = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, code = np.unique(letters, return_inverse=True)
        self.n, self.words = len(code), len(words)
        marks = np.flatnonzero(code == 0)
        rest = np.repeat(marks, np.diff(marks, prepend=-1)) - np.arange(self.n)
        rank, length = code, 1
        while length <= rest.max():  # ranks by the first letters, twice as many in each round
            ahead = np.zeros(self.n, np.int64)
            ahead[:-length] = rank[length:]
            ahead[rest < length] = 0
            rank, length = np.unique(rank * np.int64(self.n) + ahead, return_inverse=True)[1], 2 * length
        self.before = code[np.argsort(rank, kind="stable") - 1]
        order = np.argsort(self.before, kind="stable")
        self.places = self.before[order] * np.int64(self.n) + order

    def longer(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of the suffixes that have one more letter in front."""
        first = code * np.int64(self.n)
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``row, code`` for each letter that stands before a suffix of the interval of a row."""
        size = high - low
        wide = np.flatnonzero(size > len(self.alphabet))
        small = np.flatnonzero(size <= len(self.alphabet))
        row = np.repeat(small, size[small])
        seen = np.unique(row * len(self.alphabet) + self.before[spread(low[small], size[small])])
        every = (wide[:, None] * len(self.alphabet) + np.arange(len(self.alphabet))).ravel()
        row, code = np.divmod(np.concatenate([seen, every]), len(self.alphabet))
        return row[code > 0], code[code > 0]

    def one_error_in_turns(self, words: list[str], exact: np.ndarray, at_once: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`one_error` for so few words at once that their many possible errors take little memory."""
        found = [(first + who, what) for first in range(0, len(words), at_once)
                 for who, what in [self.one_error(words[first:first + at_once], exact[first:first + at_once])]]
        return tuple(map(np.concatenate, zip(*found)))

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``asked, found``: pairs of places in ``words`` and in the index, of words that are one letter apart.

        The last ``exact`` letters of the word asked about are the same in both.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        codes[self.alphabet[codes] != letters] = len(self.alphabet)  # stands nowhere in the index
        letter = lambda who, at: codes[ends[who] - 1 - at]

        def read_on(who, at, low, high):
            low, high = self.longer(letter(who, at), low, high)
            there = high > low
            return who[there], at[there] + 1, low[there], high[there]

        who = np.arange(len(words))
        state = who, np.zeros_like(who), np.zeros_like(who), np.full_like(who, self.words)
        ready = []
        while len(state[0]):
            begun = state[1] < exact[state[0]]
            ready.append([part[~begun] for part in state])
            state = read_on(*[part[begun] for part in state])
        intact = tuple(map(np.concatenate, zip(*ready))) if ready else state
        spent, found = tuple(part[:0] for part in intact), []
        while len(intact[0]) or len(spent[0]):
            who, at, low, high = intact
            open_ = at < sizes[who]
            row, code = self.next_letters(low, high)
            own = np.full(len(who), -1)
            own[open_] = letter(who[open_], at[open_])
            other = code != own[row]
            row, code = row[other], code[other]
            wider = self.longer(code, low[row], high[row])
            added = who[row], at[row], *wider
            replaced = [part[open_[row]] for part in (who[row], at[row] + 1, *wider)]
            following = np.full(len(who), -1)
            more = at + 1 < sizes[who]
            following[more] = letter(who[more], at[more] + 1)
            last = open_ & (own != following)  # of equal letters in a row, only the last is left out
            dropped = who[last], at[last] + 1, low[last], high[last]
            spent = [np.concatenate(parts) for parts in zip(spent, added, replaced, dropped)]
            intact = read_on(*[part[open_] for part in intact])

            ended = spent[1] == sizes[spent[0]]
            who, _, low, high = (part[ended] for part in spent)
            first, last = self.longer(np.zeros_like(who), low, high)
            found.append((who[last > first], first[last > first]))
            spent = read_on(*[part[~ended] for part in spent])
        return tuple(map(np.concatenate, zip(*found))) if found else (who[:0], who[:0])
