"""Find benchmark items in training texts.

Test items form a BM25 inverted index.  Every passage of every text is a
query, and all items above a score threshold are retrieved by block-max WAND:
a passage is dropped if the largest weights of its terms cannot add up to the
threshold anywhere, then blocks of items are dropped by the largest weights
within the block, and only what is left is scored in full.  Retrieved items
count if the passage also holds their question and their answer word for word.

An item's weights are divided by its score for itself, so a score is the share
of the item that a passage covers, and one threshold suits all items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

K1, B = 1.2, 0.75           # the usual BM25 constants
SHINGLE = 5                 # words compared at a time when a match is verified
BLOCK = 4                  # items that share one row of largest weights
SHARD = 256                 # items whose posting lists are searched together
GROUP = 1 << 17             # words handled at a time
MEMO = 1 << 18              # spellings remembered by a task
UNKNOWN, NO_WORD = -1, -2

LEAK = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def normal(token: str) -> str:
    """A word without case, punctuation or underscores."""
    return token.lower() if token.isalnum() else re.sub(r"[\W_]+", "", token.lower())


def words_of(text: str | None) -> list[str]:
    return [w for w in map(normal, (text or "").split()) if w]


class _TermIds(dict):
    """Term id of every spelling met so far."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, token: str) -> int:
        word = normal(token)
        found = self.terms.get(word, UNKNOWN) if word else NO_WORD
        if len(self) >= MEMO:
            self.clear()
        if len(token) <= 64:
            self[token] = found
        return found


@dataclass
class _Postings:
    """For each term the columns (items, or blocks of them) where it has a
    weight.  Only these are stored, so the size follows the items' words."""

    terms: np.ndarray           # sorted terms that have a list
    begin: np.ndarray           # where each term's list begins, and the end
    column: np.ndarray
    weight: np.ndarray
    width: int                  # number of columns

    @classmethod
    def build(cls, terms: np.ndarray, columns: np.ndarray, weights: np.ndarray, width: int) -> _Postings:
        """Lists with the largest weight of each term and column."""
        order = np.lexsort((-weights, columns, terms))
        terms, columns, weights = terms[order], columns[order], weights[order]
        largest = np.r_[True, (np.diff(terms) != 0) | (np.diff(columns) != 0)]
        listed, begin = np.unique(terms[largest], return_index=True)
        return cls(listed, np.r_[begin, largest.sum()], columns[largest].astype(np.int32),
                   weights[largest].astype(np.float32), width)

    def add_up(self, terms: np.ndarray, rows: np.ndarray, height: int) -> np.ndarray:
        """Sum the lists of ``terms`` into the given rows of a table."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        listed = self.terms[at] == terms
        at, rows = at[listed], rows[listed]
        sizes = self.begin[at + 1] - self.begin[at]
        entries = np.repeat(self.begin[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(rows, sizes) * self.width + self.column[entries]
        return np.bincount(cells, self.weight[entries], height * self.width).reshape(height, self.width)

    def __getitem__(self, terms: np.ndarray) -> np.ndarray:
        """The weights of ``terms`` in all columns."""
        return self.add_up(terms, np.arange(len(terms)), len(terms))


@dataclass
class _Shard:
    """Posting lists of up to ``SHARD`` items of similar length."""

    items: list[int]            # positions in the index
    span: int                   # words of the longest item
    weights: _Postings          # by item
    blocks: _Postings           # by block of items: largest weight
    most: _Postings             # largest weight


def _overlap(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the shingles of ``part`` that occur in ``text``."""
    if not len(part):
        return 1.0
    width = min(SHINGLE, len(part))
    if len(text) < width:
        return 0.0
    sought = {w.tobytes() for w in np.lib.stride_tricks.sliding_window_view(part, width)}
    there = {w.tobytes() for w in np.lib.stride_tricks.sliding_window_view(text, width)}
    return len(sought & there) / len(sought)


class BenchmarkIndex:
    """Inverted index of test items ``(item_id, question, answer)``."""

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]]):
        kept = [(i, words_of(q), words_of(a)) for i, q, a in items]
        kept = sorted((x for x in kept if x[1] or x[2]), key=lambda x: (len(x[1]) + len(x[2]), x[0]))
        self.ids = [i for i, _, _ in kept]
        self.terms: dict[str, int] = {}
        coded = [[np.array([self.terms.setdefault(w, len(self.terms)) for w in part], np.int32) for part in x[1:]]
                 for x in kept]
        self.questions, self.answers = ([c[k] for c in coded] for k in (0, 1))
        bags = [Counter(np.concatenate(c).tolist()) for c in coded]
        lengths = np.array([sum(b.values()) for b in bags])
        df = np.zeros(len(self.terms))
        for bag in bags:
            df[list(bag)] += 1
        idf = np.log1p((len(bags) - df + 0.5) / (df + 0.5))
        self.shards = []
        for start in range(0, len(bags), SHARD):
            items = list(range(start, min(start + SHARD, len(bags))))
            postings = []
            for column, i in enumerate(items):
                terms = np.fromiter(bags[i], np.int64)
                tf = np.fromiter(bags[i].values(), float)
                part = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[i] / lengths.mean()))
                postings.append((terms, np.full(len(terms), column), part / part.sum()))
            terms, columns, weights = map(np.concatenate, zip(*postings))
            blocks = -(-len(items) // BLOCK)
            self.shards.append(_Shard(items, int(lengths[items].max()),
                                      _Postings.build(terms, columns, weights, blocks * BLOCK),
                                      _Postings.build(terms, columns // BLOCK, weights, blocks),
                                      _Postings.build(terms, np.zeros_like(columns), weights, 1)))

    def search(self, texts: Iterable[str | None], threshold: float, overlap: float) -> Iterator[list[dict]]:
        """Verified items of each text, by item id."""
        ids, held, size = _TermIds(self.terms), [], 0
        for text in texts:
            terms = np.fromiter(map(ids.__getitem__, (text or "").split()), np.int32)
            held.append(terms[terms != NO_WORD])
            size += len(held[-1])
            if size >= GROUP:
                yield from self._search(held, threshold, overlap)
                held, size = [], 0
        if held:
            yield from self._search(held, threshold, overlap)

    def _search(self, texts: list[np.ndarray], threshold: float, overlap: float) -> list[list[dict]]:
        found: list[dict[int, dict]] = [{} for _ in texts]
        for shard in self.shards:
            for owner, passage, item, score in self._retrieve(shard, texts, threshold):
                question = _overlap(self.questions[item], passage)
                answer = _overlap(self.answers[item], passage)
                best = found[owner].get(item)
                if question >= overlap and answer >= overlap and (best is None or score > best["score"]):
                    found[owner][item] = {"item_id": self.ids[item], "score": score,
                                          "question_overlap": question, "answer_overlap": answer}
        return [sorted(f.values(), key=lambda x: x["item_id"]) for f in found]

    def _retrieve(self, shard: _Shard, texts: list[np.ndarray],
                  threshold: float) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """Text, passage, item and score of all passages above the threshold.

        A passage is two neighbouring strides of the longest item's length, so
        every item that a text holds lies whole in one of its passages.
        """
        sizes = np.array([len(t) for t in texts])
        strides = np.maximum(1, -(-sizes // shard.span))
        first = np.r_[0, np.cumsum(strides)]
        place = np.arange(sizes.sum()) - np.repeat(np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        stride = np.repeat(first[:-1], sizes) + place // shard.span
        terms = np.concatenate(texts)
        known = terms >= 0
        # Each term counts once in a stride.
        distinct = np.unique(stride[known] * len(self.terms) + terms[known])
        stride, terms = np.divmod(distinct, max(1, len(self.terms)))

        def bound(largest: _Postings, rows: np.ndarray) -> np.ndarray:
            """Upper bounds of each passage's scores."""
            sums = largest.add_up(terms[rows], stride[rows], int(first[-1]) + 1)
            sums[:-1] += np.where(last[:, None], 0, sums[1:])
            return sums[:-1]

        last = np.zeros(first[-1], bool)
        last[first[1:] - 1] = True
        slack = threshold - 1e-4
        open_strides = bound(shard.most, np.arange(len(terms)))[:, 0] >= slack
        needed = open_strides | np.r_[False, open_strides[:-1]]
        blocks = bound(shard.blocks, np.flatnonzero(needed[stride])) >= slack
        blocks &= open_strides[:, None]
        for at in np.flatnonzero(blocks.any(axis=1)).tolist():
            owner = int(np.searchsorted(first, at, side="right")) - 1
            begin = (at - first[owner]) * shard.span
            passage = texts[owner][begin:begin + 2 * shard.span]
            present = np.unique(passage[passage >= 0])
            scores = shard.weights.add_up(present, np.zeros(len(present), np.int64), 1)[0]
            for block in np.flatnonzero(blocks[at]).tolist():
                for k in range(block * BLOCK, (block + 1) * BLOCK):
                    if scores[k] >= slack:
                        yield owner, passage, shard.items[k], float(scores[k])


def build_indexes(benchmark: DataFrame, item: str = "item_id", question: str = "question",
                  answer: str = "answer", part_bytes: int = 16 << 20) -> Iterator[BenchmarkIndex]:
    """Indexes that together hold every test item, each of about
    ``part_bytes`` of text, which bounds what one search sends to the tasks.
    Items without a word are left out."""
    size = F.length(F.coalesce(F.col(question), F.lit(""))) + F.length(F.coalesce(F.col(answer), F.lit("")))
    parts = 1 + (benchmark.agg(F.sum(size)).first()[0] or 0) // part_bytes
    rows = benchmark.select(F.col(item).alias("i"), F.col(question).alias("q"), F.col(answer).alias("a"))
    for part in range(parts):
        yield BenchmarkIndex(tuple(r) for r in rows.where(F.pmod(F.xxhash64("i"), F.lit(parts)) == part).collect())


def leaks(spark: SparkSession, index: BenchmarkIndex, text: Column, threshold: float = 0.75,
          overlap: float = 0.8) -> Column:
    """Array column of the test items that each whole text holds.

    An item counts if a passage reaches ``threshold`` of its own BM25 score
    and holds at least ``overlap`` of the five-word shingles of its question
    and of its answer (a shorter part is one shingle, an empty one is met).
    Null and empty texts hold none.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(LEAK)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.search(texts, threshold, overlap)), dtype=object)

    return search(text)
