"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to pass rows to Python by the thousand, or fewer where texts are long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return docs


def making_room(docs: DataFrame, *names: str) -> DataFrame:
    """``docs``, in which a column named like one of ``names`` is called ``<name>_given``, in its old place.

    Operators that add columns call this first, so a column that the caller
    already has under such a name is neither lost nor mixed up with the new one.
    """
    taken = {column.lower() for column in docs.columns}
    for column in docs.columns:
        if column.lower() in names:
            other = f"{column}_given"
            while other.lower() in taken:
                other += "_"
            taken.add(other.lower())
            docs = docs.withColumnRenamed(column, other)
    return docs


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared ``spark.checkpoint.dir``, scheme included."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back, which cuts its lineage."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_held: dict[tuple, object] = {}


def held(make: Callable, *args):
    """``make(*args)``, kept for the next tasks of this worker process until another operator needs the memory."""
    key = (make, args)
    if key not in _held:
        release()
        _held[key] = make(*args)
    return _held[key]


def release() -> None:
    """Let go of what an earlier operator has left in this worker process."""
    _held.clear()


class WordIndex(dict):
    """Numbers words in the order in which they are first looked up.

    ``index[word]`` never fails: an unseen word gets the next number and joins
    ``fresh``, the words whose derived values the caller still has to compute.
    """

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []
        self.uses = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        uses = np.bincount(numbers, minlength=len(self))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return numbers

    def keep_common(self, least: int = 3) -> np.ndarray:
        """Forget words used fewer than ``least`` times, and number the others anew; returns their old numbers."""
        kept = np.flatnonzero(self.uses >= least)
        words = list(self)
        self.clear()
        self.update((words[old], new) for new, old in enumerate(kept.tolist()))
        self.uses = self.uses[kept] // 2  # older uses count less
        return kept


class Growing:
    """An array that is appended to in amortised constant time.

    Memory for ``room`` values is set aside, and only taken as it fills. An
    array that need not move as it grows leaves no gaps behind.
    """

    def __init__(self, dtype, first: list = (), room: int = 1024) -> None:
        self._held, self.size = np.empty((room, *np.shape(first)[1:]), dtype), 0
        self.append(np.array(first, dtype))

    def refill(self, values: np.ndarray) -> None:
        """Hold ``values`` in place of all others."""
        self.size = 0
        self.append(values)

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self._held):
            larger = np.empty((2 * end, *self._held.shape[1:]), self._held.dtype)
            larger[:self.size] = self.values
            self._held = larger
        self._held[self.size:end] = values
        self.size = end

    @property
    def values(self) -> np.ndarray:
        return self._held[:self.size]


class Ragged:
    """Arrays of differing lengths, stored end to end; rows are appended in blocks."""

    def __init__(self, dtype) -> None:
        self._held, self._starts = Growing(dtype), Growing(np.int64, [0])

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self._starts.append(self._held.size + np.cumsum(lengths))
        self._held.append(values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen rows end to end, and the length of each."""
        starts = self._starts.values[rows]
        lengths = self._starts.values[rows + 1] - starts
        return self._held.values[spread(starts, lengths)], lengths


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair of a start and a length, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for every i; ``root`` leads each node to its set's smallest."""
    while len(a := a[apart := root[a] != root[b]]):
        b = b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``keys`` so that no group is cut in two.

    Each frame holds about ``rows`` rows; a longer group comes in one piece.
    """
    held: list[pd.DataFrame] = []
    count = 0
    for batch in batches:
        if batch.empty:
            continue
        held.append(batch)
        count += len(batch)
        if count < rows:
            continue
        frame = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
        last = np.ones(len(frame), bool)
        for key in keys:
            last &= (frame[key] == frame[key].iloc[-1]).to_numpy()
        cut = len(frame) - int(last.sum())
        if cut:
            yield frame.iloc[:cut]
            frame = frame.iloc[cut:].reset_index(drop=True)
        held, count = [frame], len(frame) if cut else 0
    if held:
        frame = pd.concat(held, ignore_index=True)
        if len(frame):
            yield frame
