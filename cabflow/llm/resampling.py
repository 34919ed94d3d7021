"""Draw documents so that their words are spread like those of a target.

Each document is weighed by hashed n-gram features: how much more often the
target has them than the corpus (Xie et al., "Data selection for language
models via importance resampling", 2023).  Adding Gumbel noise to the weight
turns the highest scores into a weighted draw without replacement.

The scores are ranked by parallel sorting by regular sampling (Shi and
Schaeffer, 1992): every part of the table is sorted where it is, and every
so-many-th row of these runs is a sample.  The sorted samples give splitters,
rows are exchanged by the segment between splitters that they lie in, and each
segment is sorted on its own.  The segments' sizes, summed up, give exact ranks.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

SEGMENT = 1 << 14           # rows to a segment, about
MOST_SEGMENTS = 1 << 14
SAMPLES = 1 << 20           # most rows sampled for the splitters
MEMO = 1 << 19              # features whose bucket a task remembers
SLICE = 1 << 22             # bytes split into words at a time

# ASCII letters and digits, and all else beyond ASCII, make up words.
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_TABLE = bytes(c if c >= 128 or c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


class Buckets(dict):
    """Bucket of every feature met so far."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, feature: bytes) -> int:
        found = zlib.crc32(feature) % self.size
        if len(self) >= MEMO:
            self.clear()
        if len(feature) <= 64:
            self[feature] = found
        return found

    def of_text(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all runs of 1 to
        ``longest`` of them."""
        plain, start, count, before, found = (text or "").encode("utf-8").translate(_TABLE), 0, 0, [], []
        while start < len(plain):
            end = plain.find(b" ", start + SLICE)
            end = len(plain) if end < 0 else end
            words, start = plain[start:end].split(), end
            count += len(words)
            found.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            for n in range(2, longest + 1):
                # Runs may begin among the last words of the slice before.
                row = before[max(0, len(before) - n + 1):] + words
                runs = (b" ".join(row[i:i + n]) for i in range(len(row) - n + 1))
                found.append(np.fromiter(map(self.__getitem__, runs), np.int64))
            before = (before + words)[-longest:]
        return count, np.concatenate(found) if found else np.empty(0, np.int64)


def count_features(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Uses of every bucket's features in all texts (the frame's only column)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, uses = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                np.add.at(uses, place.of_text(text, longest)[1], 1)
        yield pd.DataFrame({"bucket": np.flatnonzero(uses), "uses": uses[uses > 0]})

    summed = texts.mapInPandas(counted, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses")).toPandas()
    uses = np.zeros(buckets, np.int64)
    uses[summed.iloc[:, 0].to_numpy(np.int64)] = summed.iloc[:, 1]
    return uses


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_corpus + size)) / float((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gained: np.ndarray, longest: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (the mean gain of its
    features, rounded down) of every row of ``id`` and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(gained)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = Buckets(len(shared.value))
        for batch in batches:
            found = [place.of_text(t, longest) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_words": [n for n, _ in found], "n_features": [len(f) for _, f in found],
                                "weight": [int(shared.value[f].sum()) // max(1, len(f)) for _, f in found]})

    return docs.mapInPandas(weighed, "id string, n_words long, n_features long, weight long")


def rank_rows(spark: SparkSession, rows: DataFrame, by: list[str], wanted: int, folder: str) -> DataFrame:
    """Add ``rank`` (from 1) to the first ``wanted`` rows in ascending order of
    the long columns ``by``; it is null in the others.

    ``rows`` must be a written table, no value of ``by`` may be null, and no
    two rows may be equal in all of them.
    """
    total = rows.count()
    segments = min(MOST_SEGMENTS, 1 + total // SEGMENT)
    step = 1 + total // min(SAMPLES, 4 * segments * segments)

    def every_so_many(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passed = 0
        for batch in batches:
            yield batch.iloc[-passed % step::step]
            passed += len(batch)

    runs = rows.select(*by).sortWithinPartitions(*by)
    samples = runs.mapInPandas(every_so_many, runs.schema).toPandas().sort_values(by)
    samples = list(zip(*(samples[c].tolist() for c in by)))
    shared = spark.sparkContext.broadcast([samples[i * len(samples) // segments] for i in range(1, segments) if samples])

    @F.pandas_udf("int")
    def segment(*values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, row) for row in zip(*(v.tolist() for v in values))], dtype="int32")

    dealt = materialize(spark, rows.withColumn("segment", segment(*by)), f"{folder}/segments")
    starts, before = [], 0
    for number, size in sorted(map(tuple, dealt.groupBy("segment").count().collect())):
        # Segments that begin behind the last rank need no sorting.
        if before < wanted:
            starts.append((number, before))
        before += size
    starts = spark.createDataFrame(starts, "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*by))
    ranked = dealt.join(F.broadcast(starts), "segment").withColumn("rank", place + F.col("before"))
    rest = dealt.join(F.broadcast(starts), "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).select(*rows.columns, "rank")
            .union(rest.select(*rows.columns, "rank")))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: int = 2024) -> DataFrame:
    """Weigh all documents by how much they read like ``target`` (its column
    ``text``) and draw ``percent`` of those with ``least_words`` or more:
    the key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of letters, digits and anything beyond ASCII, with A-Z
    lower-cased; features are runs of up to ``longest`` words.  The weight is
    the mean gain of a document's features in thousandths, rounded down, and 0
    without any.  The draw ranks scores from 1, ties to the smaller key; the
    others have no rank.  Its noise depends on ``seed`` and the key alone.

    Null texts are empty.  Rows without a key share one noise and come last on
    ties.  Repeated rows are drawn one by one.
    """
    folder = run_dir(spark, "resampling")
    gained = gains(count_features(docs.select(text), buckets, longest), count_features(target.select(text), buckets, longest))
    weighed = weigh(docs.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text")), gained, longest)
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("id", F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (noise.cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = materialize(spark, scored.select(
        F.col("id").cast("long").alias(key), "n_words", "n_features", "weight", "score", (-F.col("score")).alias("_down"),
        F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
        F.monotonically_increasing_id().alias("_row")), f"{folder}/scored")
    long_enough = scored.where(F.col("n_words") >= least_words)
    wanted = percent * long_enough.count() // 100
    ranked = rank_rows(spark, long_enough, ["_down", "_id", "_row"], wanted, folder)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(short).select(key, "n_features", "weight", "score", "rank")
