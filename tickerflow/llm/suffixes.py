"""Exact removal of passages that repeat across documents, by a sparse suffix array.

A byte goes if a string of ``GRAM`` bytes around it also starts in a document
with a smaller id. Sorting every suffix of a large corpus would move each byte
many times over, so only some suffixes are sorted. Every string of ``GRAM``
bytes picks one place in it by its content alone: that of its least hashed lead
(``LEAD`` bytes). Equal strings pick the same place, so it is enough to sort the
suffixes that start at picked places, each with the few bytes before it. They are
compared byte by byte; hashes only choose what to compare.

1. The leads of all documents are gathered by hash, to find those that more
   than one document has.
2. Suffixes with such leads are range-partitioned by their leading bytes, at
   splitters from a sample. All suffixes of equal lead fall between the same two
   splitters, so no match lies across a boundary. Each bucket is sorted by a
   multikey quicksort, and equal strings are neighbours.
3. The marks found there are laid on the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.common import in_small_batches, making_room, spread, whole_groups

GRAM, LEAD = 50, 24
SPAN = GRAM - LEAD  # a string's place lies this far behind its start at most
PLACE = np.uint64((1 << 30) - 1)
STRINGS_AT_ONCE = 500_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                              0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)]


def mixed(*words: np.ndarray) -> np.ndarray:
    total = words[0] * ODD[0]
    for factor, word in zip(ODD[1:], words[1:]):
        total ^= total >> np.uint64(32)
        total = (total + word) * factor
    return total ^ (total >> np.uint64(29))


class Strings:
    """Bytes that can be read as 8-byte words and as strings of ``GRAM`` bytes from any place."""

    def __init__(self, data: bytes) -> None:
        self.bytes = np.frombuffer(data + bytes(8), np.uint8)
        self.words = np.ndarray((len(data) + 1,), "<u8", self.bytes, strides=(1,))

    def grams(self, starts: np.ndarray) -> np.ndarray:
        return mixed(*(self.words[starts + i] for i in (0, 8, 16, 24, 32, 40, GRAM - 8)))


class Texts(Strings):
    """Some texts end to end, and the suffixes that their strings of ``GRAM`` bytes pick.

    For suffix i: ``owner`` is its text, ``place`` where it starts, ``low`` and
    ``high`` are the first and the last start of the strings that pick it,
    ``lead`` is the hash of its first bytes.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in texts], np.int64)
        super().__init__(b"".join(texts))
        n = len(self.bytes) - 8
        if n < GRAM:
            self.owner = self.place = self.low = self.high = np.zeros(0, np.int64)
            self.lead = np.zeros(0, np.uint64)
            return
        leads = n - LEAD + 1
        hashed = mixed(*(self.words[i:i + leads] for i in range(0, LEAD, 8)))
        least, width = (hashed & ~PLACE) | np.arange(leads, dtype=np.uint64), 1
        while 2 * width <= SPAN + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if rest := SPAN + 1 - width:
            least = np.minimum(least[:-rest], least[rest:])
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.lengths)
        inside = np.flatnonzero(owner[:n - GRAM + 1] == owner[GRAM - 1:])
        place, owner = (least[inside] & PLACE).astype(np.int64), owner[inside]
        new = np.ones(len(inside), bool)
        new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        self.owner, self.place, self.low = owner[first].astype(np.int64), place[first], inside[first]
        self.high = inside[np.append(first[1:], len(inside)) - 1] if len(first) else first
        self.lead = hashed[self.place]

    def names(self) -> np.ndarray:
        """A number for all that the strings of each suffix cover, and for where in it the suffix starts."""
        return mixed(self.grams(self.low), self.grams(self.high), (self.place - self.low).astype(np.uint64),
                     (self.high - self.low).astype(np.uint64))


def in_parts(batches: Iterable[pd.DataFrame], most_bytes: int = 1 << 19) -> Iterator[tuple[pd.DataFrame, Texts]]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        part = np.cumsum([len(t) for t in texts]) // most_bytes if texts else []
        for at in np.unique(part):
            low, high = np.searchsorted(part, [at, at + 1])
            yield batch.iloc[low:high], Texts(texts[low:high])


def lead_codes(leads: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = ((leads >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return bucket.astype(np.int64), leads.astype(np.uint32)


def multikey_order(text: Strings, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``GRAM`` bytes at ``starts``, and where in it each group of equal ones begins.

    A quicksort by the first eight bytes, then, only within runs of ties, by the next eight, and so on.
    """
    order, tied = np.arange(len(starts)), np.arange(len(starts))
    new, run = np.zeros(len(starts), bool), np.zeros(len(starts), np.int64)
    new[:1] = True
    for offset in (*range(0, GRAM - 8, 8), GRAM - 8):
        key = text.words[starts[order[tied]] + offset].byteswap()
        by_key = np.argsort(key) if offset == 0 else np.lexsort((key, run))
        order[tied], key, run = order[tied[by_key]], key[by_key], run[by_key]
        begins = np.ones(len(tied), bool)
        begins[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new[tied] |= begins
        run = np.cumsum(begins)
        # Runs of wholly equal strings, as most are by now, need no further sorting.
        at, differs = starts[order[tied]], np.zeros(len(tied), bool)
        for further in (*range(offset + 8, GRAM - 8, 8), GRAM - 8):
            word = text.words[at + further]
            differs[1:] |= word[1:] != word[:-1]
        mixed_run = np.bincount(run, differs & ~begins, minlength=1) > 0
        tied, run = tied[mixed_run[run]], run[mixed_run[run]]
        if not len(tied):
            break
    return order, np.flatnonzero(new)


def shared_leads(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, leads``: for each document, the leads that other documents have too."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, count = [], [], 0

        def blocks() -> pd.DataFrame:
            owner, lead = (np.concatenate(x) for x in zip(*held))
            bucket, code = lead_codes(lead, buckets)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            every = np.concatenate(ids)
            rows = []
            for number, part in zip(found.tolist(), np.split(order, first[1:])):
                docs_here, index = np.unique(owner[part], return_inverse=True)
                rows.append((number, code[part].tobytes(), index.astype("<u4").tobytes(), every[docs_here].tobytes()))
            return pd.DataFrame(rows, columns=["bucket", "codes", "owners", "ids"])

        for rows, texts in in_parts(batches):
            once = np.unique(mixed(texts.lead, texts.owner.astype(np.uint64)), return_index=True)[1]
            held.append((texts.owner[once] + sum(map(len, ids)), texts.lead[once]))
            ids.append(rows["doc_id"].to_numpy(np.int64))
            count += len(once)
            if count > 500_000:
                yield blocks()
                held, ids, count = [], [], 0
        if count:
            yield blocks()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["bucket"], rows=1):
            for bucket, blocks in frame.groupby("bucket"):
                code = np.concatenate([np.frombuffer(b, np.uint32) for b in blocks["codes"]])
                doc = np.concatenate([np.frombuffer(i, np.int64)[np.frombuffer(o, "<u4")]
                                      for i, o in zip(blocks["ids"], blocks["owners"])])
                order = np.argsort(code)
                code, doc = code[order], doc[order]
                first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
                several = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
                some = np.repeat(several, np.diff(np.append(first, len(code))))
                yield pd.DataFrame({"doc_id": doc[some], "lead": (bucket << 32) | code[some].astype(np.int64)})

    blocks = docs.mapInPandas(gather, "bucket long, codes binary, owners binary, ids binary")
    leads = (blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket")
             .mapInPandas(compare, "doc_id long, lead long"))
    return leads.groupBy("doc_id").agg(F.collect_list("lead").alias("leads"))


def sampled_splitters(docs: DataFrame, buckets: int, rows: int, most_rows: int = 2000) -> np.ndarray:
    """``buckets - 1`` leading words that cut the suffixes of about ``most_rows`` sampled documents evenly."""
    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts in in_parts(batches):
            yield pd.DataFrame({"word": texts.words[texts.place[::8]].byteswap().view(np.int64)})

    sample = docs.sample(min(1.0, most_rows / max(rows, 1)), seed=1).mapInPandas(leading, "word long").toPandas()
    words = np.sort(sample["word"].to_numpy().view(np.uint64))
    if not len(words) or buckets < 2:
        return np.zeros(0, np.uint64)
    return np.unique(words[np.arange(1, buckets) * len(words) // buckets])


def repeated_strings(docs: DataFrame, leads: DataFrame, buckets: int, splitters: np.ndarray) -> DataFrame:
    """``doc_id, names, marks``: which strings of a document also start in one with a smaller id.

    ``names`` are suffixes (:meth:`Texts.names`); bit i of a mark is the string
    that starts i bytes after the suffix's first.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in in_parts(batches):
            bucket, code = lead_codes(texts.lead, buckets)
            counts = rows["leads"].map(len).to_numpy()
            wanted = np.concatenate(rows["leads"].to_list()).astype(np.int64).view(np.uint64)
            owner = np.repeat(np.arange(len(rows)), counts).astype(np.uint64)
            own = mixed(((bucket << 32) | code.astype(np.int64)).view(np.uint64), texts.owner.astype(np.uint64))
            some = np.flatnonzero(np.isin(own, mixed(wanted, owner)))
            names = texts.names()[some]
            once = np.unique(mixed(names, texts.owner[some].astype(np.uint64)), return_index=True)[1]
            some, names = some[once], names[once]
            low, high = texts.low[some], texts.high[some]
            target = np.searchsorted(splitters, texts.words[texts.place[some]].byteswap(), side="right")
            order = np.argsort(target, kind="stable")
            found, first = np.unique(target[order], return_index=True)
            ids, blocks = rows["doc_id"].to_numpy(np.int64)[texts.owner[some]], []
            for number, part in zip(found.tolist(), np.split(order, first[1:])):
                sizes = high[part] - low[part] + GRAM
                blocks.append((number, zstandard.compress(texts.bytes[spread(low[part], sizes)].tobytes(), 1),
                               sizes.astype(np.uint8).tobytes(), ids[part].tobytes(), names[part].tobytes()))
            yield pd.DataFrame(blocks, columns=["bucket", "strings", "sizes", "ids", "names"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["bucket"], rows=1):
            for _, blocks in frame.groupby("bucket"):
                joined = lambda column, kind: np.frombuffer(b"".join(blocks[column]), kind)
                data, sizes = Strings(b"".join(map(zstandard.decompress, blocks["strings"]))), joined("sizes", np.uint8).astype(np.int64)
                doc, names = joined("ids", np.int64), joined("names", np.uint64)
                strings = sizes - GRAM + 1
                begin, upto = np.cumsum(sizes) - sizes, np.append(0, np.cumsum(strings))
                # Equal strings begin alike, so a large bucket is sorted in parts. What is held
                # of each string is small: a bucket has many times more of them than bytes.
                row, start = np.empty(upto[-1], np.int32), np.empty(upto[-1], np.int32)
                part, parts = np.empty(upto[-1], np.uint16), np.uint64(1 + upto[-1] // STRINGS_AT_ONCE)
                for low in range(0, len(sizes), 10_000):
                    some, held = slice(low, low + 10_000), slice(upto[low], upto[min(low + 10_000, len(sizes))])
                    row[held] = np.repeat(np.arange(len(sizes))[some], strings[some])
                    start[held] = spread(begin[some], strings[some])
                    part[held] = mixed(data.words[start[held]]) % parts
                marks = np.zeros(len(sizes), np.int64)
                for number in range(int(parts)):
                    here = np.flatnonzero(part == number)
                    if not len(here):
                        continue
                    order, first = multikey_order(data, start[here])
                    here = here[order]
                    owner = doc[row[here]]
                    earliest = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(order))))
                    again = here[owner > earliest]
                    np.bitwise_or.at(marks, row[again], np.left_shift(1, again - upto[row[again]]))
                some = marks > 0
                yield pd.DataFrame({"doc_id": doc[some], "name": names[some].view(np.int64), "mark": marks[some]})

    blocks = docs.join(leads, "doc_id").select("doc_id", "text", "leads").mapInPandas(
        cut, "bucket long, strings binary, sizes binary, ids binary, names binary")
    marks = (blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket")
             .mapInPandas(compare, "doc_id long, name long, mark long"))
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("name", "mark")).alias("found")).select(
        "doc_id", F.col("found.name").alias("names"), F.col("found.mark").alias("marks"))


def removed_bytes(texts: Texts, rows: pd.DataFrame) -> np.ndarray:
    """For each byte of ``texts``, whether a marked string covers it."""
    change = np.zeros(len(texts.bytes) + 1, np.int32)
    known = rows["names"].notna().to_numpy()
    if known.any():
        counts = np.array([len(x) if k else 0 for x, k in zip(rows["names"], known)])
        owner = np.repeat(np.arange(len(rows)), counts).astype(np.uint64)
        names = np.concatenate(rows["names"][known].to_list()).astype(np.int64).view(np.uint64)
        marks = np.concatenate(rows["marks"][known].to_list()).astype(np.int64)
        key = mixed(names, owner)
        order = np.argsort(key)
        key, marks = key[order], marks[order]
        own = mixed(texts.names(), texts.owner.astype(np.uint64))
        at = np.minimum(np.searchsorted(key, own), len(key) - 1)
        hit = np.flatnonzero(key[at] == own)
        bits = np.unpackbits(marks[at[hit]].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        start = texts.low[hit[which]] + bit
        np.add.at(change, start, 1)
        np.add.at(change, start + GRAM, -1)
    return np.cumsum(change)[:len(texts.bytes) - 8] > 0


def remove_repeats(docs: DataFrame, bucket_bytes: int = 8 << 20, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes that stay) and ``removed`` (the runs of bytes that go).

    With ``as_text``, ``kept`` is a string; a character of which only some bytes
    stay goes.

    A byte of the UTF-8 text goes if a string of 50 bytes that covers it also
    starts in a document with a smaller doc_id; strings are judged on the input.
    Rows with the same doc_id don't affect each other. A null text counts as
    empty; a row with a null doc_id keeps all of its text and affects no other.
    A column ``kept`` or ``removed`` of ``docs`` is returned as ``kept_given`` or ``removed_given``.
    """
    columns = making_room(docs, "kept", "removed").columns
    docs = making_room(docs, "kept", "removed", "names", "marks", "applied")
    long_enough = F.octet_length("text") >= GRAM
    # Both joins below read these rows by doc_id. Said apart, the first filter is the one
    # that an inner join adds itself; so the plans are alike and the texts are shuffled once.
    compared = in_small_batches(docs).where("doc_id is not null").where(long_enough)
    texts = compared.select("doc_id", "text")
    size, rows = texts.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    leads = shared_leads(texts, buckets)
    marks = repeated_strings(texts, leads, buckets, sampled_splitters(texts, buckets, rows))

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, removed array<struct<start:int,end:int>>")
    def applied(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            batch, kept, runs = pd.concat(columns, axis=1, keys=["text", "names", "marks"]), [], []
            for rows, texts in in_parts([batch]):
                gone, begin = removed_bytes(texts, rows), 0
                for length, known in zip(texts.lengths.tolist(), rows["names"].notna()):
                    own, data = gone[begin:begin + length], texts.bytes[begin:begin + length]
                    begin += length
                    kept.append((data[~own] if known else data).tobytes())
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).tolist() if known else []
                    runs.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            if as_text:
                kept = [data.decode(errors="ignore") for data in kept]
            yield pd.DataFrame({"kept": kept, "removed": runs})

    found = (compared.join(marks, "doc_id", "left").withColumn("applied", applied("text", "names", "marks"))
             .select(*docs.columns, "applied.kept", "applied.removed"))
    text = F.coalesce("text", F.lit(""))
    others = docs.where(~F.coalesce(F.col("doc_id").isNotNull() & long_enough, F.lit(False))).select(
        *docs.columns, (text if as_text else text.cast("binary")).alias("kept"),
        F.array().cast("array<struct<start:int,end:int>>").alias("removed"))
    return found.unionByName(others).toDF(*columns, "kept", "removed")

