"""Phrases whose words occur together more often than apart.

Phrases are counted in counting quotient filters (Pandey et al., "A
general-purpose counting filter", 2017).  A word's id is 64 bits wide, so a
phrase of ``n`` words is a key of ``n`` such lanes.  The key is permuted
invertibly, which spreads phrases evenly whatever words they begin with.  Its
first ``QUOTIENT_BITS`` bits are the quotient, which is stored as the length of
its run, and the rest is the remainder, which is stored in full: nothing is
lost, and counts are exact.  Filters are sorted, so those of one range of
quotients merge whichever task counted them.

No phrase is used more often than any part of it.  Longer phrases are therefore
only counted where the parts found before are all frequent.  Tasks test this
in a table of bits whose size is bounded; if it fills up, more is counted, and
the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

QUOTIENT_BITS = 16
SHARD = 1 << 21             # phrases, repeats included, behind one range of quotients
HELD = 1 << 21              # keys a filter holds before it is passed on
SLICE = 1 << 22             # bytes of text split into words at a time
MEMO = 1 << 19              # words whose id a task remembers
BITS = 1 << 27              # most bits in the table of frequent parts
UNKNOWN = "und"

_UPPER = bytes(range(65, 91))
# Pieces end at punctuation and line breaks; "." stands for all of them.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"." * len(_ENDS) + b" ")


def split_words(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Lower-cased words of the texts in order, with ``.`` between pieces."""
    joined = b".".join((t or "").encode("utf-8") for t in texts).translate(_TABLE)
    start = 0
    while start < len(joined):
        end = joined.find(b".", start + SLICE)
        end = len(joined) if end < 0 else end
        yield joined[start:end].replace(b".", b" . ").split()
        start = end


class WordIds(dict):
    """64-bit ids of the words met; 0 is the end of a piece."""

    def __init__(self, seed: int):
        super().__init__({b".": 0})
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word, self.seed) or 1
        if len(self) >= MEMO:
            self.clear()
            self[b"."] = 0
        if len(word) <= 64:
            self[word] = found
        return found

    def language(self, name: str) -> np.uint64:
        """What sets a language's ids apart from those of others."""
        return np.uint64(xxhash.xxh64_intdigest(name.encode("utf-8"), self.seed + 1))


def _mix(lane: np.ndarray) -> np.ndarray:
    lane = (lane ^ (lane >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return lane ^ (lane >> np.uint64(29))


def permute(lanes: np.ndarray) -> np.ndarray:
    """Spread keys (a row per lane) so that the first lane depends on all."""
    lanes = lanes.copy()
    for i in range(len(lanes) - 2, -1, -1):
        lanes[i] ^= _mix(lanes[i + 1])
    return lanes


def restore(lanes: np.ndarray) -> np.ndarray:
    """The keys that ``permute`` was given."""
    lanes = lanes.copy()
    for i in range(len(lanes) - 1):
        lanes[i] ^= _mix(lanes[i + 1])
    return lanes


@dataclass
class QuotientFilter:
    """Distinct permuted keys in ascending order, and their counts."""

    lanes: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls, words: int) -> QuotientFilter:
        return cls(np.empty((words, 0), np.uint64), np.empty(0, np.int64))

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter of all keys; counts of equal keys are added."""
        lanes = np.concatenate([f.lanes for f in filters], axis=1)
        counts = np.concatenate([f.counts for f in filters])
        if not len(counts):
            return cls(lanes, counts)
        order = np.argsort(lanes[0], kind="stable")
        changed = np.diff(lanes[:, order], axis=1) != 0
        if (changed.any(axis=0) & ~changed[0]).any():
            # Different keys share the first lane, so the others must be sorted too.
            order = np.lexsort(lanes[::-1])
            changed = np.diff(lanes[:, order], axis=1) != 0
        first = np.r_[0, 1 + np.flatnonzero(changed.any(axis=0))]
        return cls(lanes[:, order[first]], np.add.reduceat(counts[order], first))

    @classmethod
    def of(cls, lanes: np.ndarray) -> QuotientFilter:
        return cls.merge([cls(permute(lanes), np.ones(lanes.shape[1], np.int64))])

    def pack(self, shards: int) -> Iterator[tuple[int, bytes]]:
        """The filter in ``shards`` equal ranges of quotients; empty ones are left out."""
        quotients = (self.lanes[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
        wide = (1 << QUOTIENT_BITS) // shards
        ends = np.searchsorted(quotients, np.arange(shards + 1) * wide)
        for shard, (i, j) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if i < j:
                runs = np.bincount(quotients[i:j] - shard * wide, minlength=wide).astype("<u4")
                head = self.lanes[0, i:j].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - QUOTIENT_BITS // 8]
                small = np.minimum(self.counts[i:j], 255)
                yield shard, b"".join((runs.tobytes(), head.tobytes(), self.lanes[1:, i:j].astype("<u8").tobytes(),
                                       small.astype(np.uint8).tobytes(),
                                       self.counts[i:j][small == 255].astype("<i8").tobytes()))

    @classmethod
    def unpack(cls, words: int, shard: int, shards: int, packed: bytes) -> QuotientFilter:
        wide = (1 << QUOTIENT_BITS) // shards
        runs = np.frombuffer(packed, "<u4", wide)
        size, at = int(runs.sum()), 4 * wide
        lanes = np.zeros((words, size), np.uint64)
        kept = 8 - QUOTIENT_BITS // 8
        head = np.zeros((size, 8), np.uint8)
        head[:, :kept] = np.frombuffer(packed, np.uint8, kept * size, at).reshape(-1, kept)
        quotients = np.repeat(np.arange(shard * wide, (shard + 1) * wide, dtype=np.uint64), runs)
        lanes[0] = head.view("<u8")[:, 0] | (quotients << np.uint64(64 - QUOTIENT_BITS))
        at += kept * size
        lanes[1:] = np.frombuffer(packed, "<u8", (words - 1) * size, at).reshape(words - 1, size)
        at += 8 * (words - 1) * size
        counts = np.frombuffer(packed, np.uint8, size, at).astype(np.int64)
        counts[counts == 255] = np.frombuffer(packed, "<i8", -1, at + size)
        return cls(lanes, counts)


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, ``id`` and ``uses`` of every word, summed within tasks."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, held = WordIds(seed), {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, uses in held.items():
                uses.pop(b".", None)
                found = np.array([ids[w] for w in uses], np.uint64) ^ ids.language(lang)
                if len(found):
                    yield pd.DataFrame({"lang": lang, "word": [w.decode("utf-8") for w in uses],
                                        "id": found.view(np.int64), "uses": list(uses.values())})
            held.clear()

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                uses = held.setdefault(lang, Counter())
                for words in split_words(texts):
                    uses.update(words)
            if sum(map(len, held.values())) >= MEMO:
                yield from rows()
        yield from rows()

    return (docs.mapInPandas(counted, "lang string, word string, id long, uses long").groupBy("lang", "word")
            .agg(F.min("id").alias("id"), F.sum("uses").alias("uses")))


class Presence:
    """Which marks of frequent parts were seen: always right when it says no."""

    def __init__(self, marks: DataFrame):
        size = 1 << 10
        while size < min(BITS, 16 * marks.count()):
            size *= 2
        slot = F.col("mark").bitwiseAND(F.lit(size - 1))
        found = (marks.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                 .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
        self.bits = np.zeros(size >> 6, np.uint64)
        self.bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)

    def test(self, marks: np.ndarray) -> np.ndarray:
        slot = marks & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_phrases(docs: DataFrame, seed: int, sizes: range, part: int, frequent: Presence, shards: int,
                   least: int) -> DataFrame:
    """Phrases of ``sizes`` words used at least ``least`` times: ``ids`` of
    their words, ``uses``, and their ``mark`` for :class:`Presence`.

    ``frequent`` has the marks of all frequent phrases of ``part`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, test = WordIds(seed), shared.value.test
        held = {n: [QuotientFilter.empty(n)] for n in sizes}

        def passed_on(n: int) -> Iterator[pd.DataFrame]:
            packed = list(QuotientFilter.merge(held[n]).pack(shards))
            held[n] = [QuotientFilter.empty(n)]
            if packed:
                yield pd.DataFrame({"words": n, "shard": [s for s, _ in packed], "filter": [p for _, p in packed]})

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for words in split_words(texts):
                    found = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
                    inside = found != 0
                    found ^= ids.language(lang)
                    parts = np.lib.stride_tricks.sliding_window_view(found, part).T if len(found) >= part else found[None, :0]
                    known = test(permute(parts)[0])
                    for i in range(part):
                        known &= inside[i:len(known) + i]
                    for n in sizes:
                        starts = max(0, len(found) - n + 1)
                        kept = np.ones(starts, bool)
                        for i in range(n - part + 1):
                            kept &= known[i:starts + i]
                        at = np.flatnonzero(kept)
                        held[n].append(QuotientFilter.of(np.stack([found[at + i] for i in range(n)])))
                        if sum(len(f.counts) for f in held[n]) >= HELD:
                            held[n] = [QuotientFilter.merge(held[n])]
                            if len(held[n][0].counts) >= HELD // 2:
                                yield from passed_on(n)
        for n in sizes:
            yield from passed_on(n)

    def merged(group: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shard = int(group[0]), int(group[1])
        whole, held = QuotientFilter.empty(words), []
        for batch in batches:
            for packed in batch["filter"]:
                held.append(QuotientFilter.unpack(words, shard, shards, packed))
                if sum(len(f.counts) for f in held) >= max(HELD // 2, len(whole.counts)):
                    whole, held = QuotientFilter.merge([whole, *held]), []
        whole = QuotientFilter.merge([whole, *held])
        often = whole.counts >= least
        lanes = whole.lanes[:, often]
        if often.any():
            yield pd.DataFrame({"ids": list(restore(lanes).T.astype(np.int64)), "uses": whole.counts[often],
                                "mark": lanes[0].astype(np.int64)})

    return (docs.mapInPandas(counted, "words int, shard int, filter binary").groupBy("words", "shard")
            .applyInPandas(merged, "ids array<long>, uses long, mark long"))


def mine_phrases(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4,
                 least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong
    together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words (2 at least), lie within a piece of text
    and are used ``a >= least`` times.  Cutting one in two gives parts used ``l``
    and ``r`` times and the score ``2000000 a / (l + r)``, rounded down; its
    weakest cut counts, and of equal ones the first.  A phrase is left out where
    a longer one that holds it is used at least ``covered`` percent as often.
    ``n`` is the language's number of words.  Equal scores are ranked by use,
    then by phrase.

    Null texts are empty; a null language is ``und``.  Repeated rows count again.
    """
    folder = run_dir(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    for seed in count(1):
        words = materialize(spark, _count_words(docs, seed), f"{folder}/words-{seed}")
        # Counts are exact only if no frequent id stands for two words.
        shared = words.groupBy("id").agg(F.count("*").alias("words"), F.sum("uses").alias("uses"))
        if shared.where((F.col("words") > 1) & (F.col("uses") >= least)).isEmpty():
            break
    totals = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    used = totals.agg(F.sum("n")).first()[0] or 0
    shards = 16
    while shards < min(1 << QUOTIENT_BITS, used // SHARD):
        shards *= 2
    often = words.where(F.col("uses") >= least)
    pairs = _count_phrases(docs, seed, range(2, 3), 1, Presence(often.select(F.col("id").alias("mark"))), shards, least)
    found = materialize(spark, pairs, f"{folder}/pairs")
    if longest > 2:
        more = _count_phrases(docs, seed, range(3, longest + 1), 2, Presence(found), shards, least)
        found = found.union(materialize(spark, more, f"{folder}/longer"))
    found = found.drop("mark")
    return _ranked(found, often, totals, covered, top)


def _ranked(found: DataFrame, words: DataFrame, totals: DataFrame, covered: int, top: int) -> DataFrame:
    parts = found.union(words.select(F.array("id"), "uses"))
    cuts = (found.select("ids", F.col("uses").alias("a"), F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut"))
            .withColumn("head", F.expr("slice(ids, 1, cut)")).withColumn("tail", F.expr("slice(ids, cut + 1, size(ids))"))
            .join(parts.toDF("head", "l"), "head").join(parts.toDF("tail", "r"), "tail"))
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), m -> "
                   "transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))")
    longer = (found.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "uses")
              .groupBy("ids").agg(F.max("uses").alias("longer")))
    hidden = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    scored = scored.join(longer, "ids", "left").where(~F.coalesce(hidden, F.lit(False)))
    scored = (scored.select("ids", "a", "weakest.*", F.col("ids")[0].alias("id"))
              .join(words.select("id", "lang"), "id"))
    by_use = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = scored.withColumn("place", F.rank().over(by_use)).where(F.col("place") <= top)
    spelled = (first.select("lang", "ids", "a", "l", "r", "score", F.posexplode("ids").alias("at", "id"))
               .join(words.select("id", "word"), "id").groupBy("lang", "ids", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    named = spelled.withColumn("phrase", F.array_join(F.col("words.word"), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
