"""Score texts by cross-entropy difference between two language models.

A target model is counted on texts of the wanted kind and a background model
on the whole corpus (Moore and Lewis, "Intelligent selection of language model
training data", 2010).  Both are interpolated word bigram models of the same
form over one vocabulary, so their losses on a word can be subtracted.  A text
whose mean difference is low reads more like the target than like the corpus.

Every word and pair of words used at least ``LEAST`` times is in the models,
which are a table that grows with the corpus.  A text's loss is a sum over its
words and pairs: that of unknown words, less a gain for each one the table has.
Gains of frequent keys are sent to all tasks; the others are looked up bucket
by bucket, where the texts' keys meet the table's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.storage import open_filesystem
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

LEAST = 2                   # uses that bring a word or a pair into the models
BIGRAM = 0.7                # weight of the pair in the interpolation
GROUP = 1 << 20             # words counted before counts are passed on
MEMO = 1 << 17              # words whose hash a task remembers
FREQUENT = 4e-6             # share of all words from which a gain is sent to all tasks
SLICE = 1 << 21             # text whose keys a task holds at a time
BUCKET_CHARS = 1 << 23      # text whose pairs or keys one bucket holds
BUCKET_KEYS = 1 << 20       # keys of the models in one bucket
# What stands before a word: the start of its text; or, for counts that are
# not of pairs, any word, and any word if the text ends with this one.
START, ANY, LAST = 1, 2, 3


class _Hashes(dict):
    """64-bit hash of every word met so far."""

    def __missing__(self, word: str) -> int:
        found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) - (1 << 63)
        if len(self) >= MEMO:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


def _encode(texts: Iterable[str | None], hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words in a row, what stands before each, and each text's size."""
    coded = [np.fromiter(map(hashes.__getitem__, (t or "").lower().split()), np.int64) for t in texts]
    sizes = np.array([len(c) for c in coded], np.int64)
    words = np.concatenate([np.empty(0, np.int64), *coded])
    before = np.r_[START, words[:-1]][:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return words, before, sizes


def _keys(before: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    """One number for a word and what stands before it; see ``_key``."""
    turned = np.asarray(before, np.int64).view(np.uint64)
    return ((turned << np.uint64(1)) | (turned >> np.uint64(63))).view(np.int64) ^ words


def _key(before: Column, word: Column) -> Column:
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


@dataclass
class ModelPair:
    """Both models: the table of gains (``key``, ``target``, ``background``),
    those of frequent keys by key, and the log chance of an unknown word."""

    gains: DataFrame
    stored: int
    frequent: np.ndarray
    frequent_gains: np.ndarray
    unknown: np.ndarray


def _pack_counts(texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], buckets: int) -> pd.DataFrame:
    """Uses of every pair in the given runs of texts (their words, sizes and
    whether each is wanted), as one row for each bucket."""
    words, sizes, wanted = (np.concatenate(part) for part in zip(*texts))
    texts.clear()
    ends = np.cumsum(sizes)[sizes > 0]
    wanted = np.repeat(wanted, sizes)
    known, word = np.unique(words, return_inverse=True)
    del words
    # A pair is numbered by its words' places; START has place 0.
    pairs = np.r_[0, word[:-1] + 1]
    pairs[np.r_[0, ends[:-1]]] = 0
    pairs *= len(known)
    pairs += word
    pairs *= 2
    pairs += wanted
    pairs, uses = np.unique(pairs, return_counts=True)
    first = np.flatnonzero(np.diff(pairs >> 1, prepend=-1))
    background, target = np.add.reduceat(uses, first), np.add.reduceat(uses * (pairs & 1), first)
    pairs = pairs[first] >> 1
    last, last_wanted = word[ends - 1], wanted[ends - 1]
    ended = np.unique(last)
    singles = [np.bincount(w, minlength=len(known)) for w in (word, word[wanted], last, last[last_wanted])]
    del word, wanted
    before = np.r_[np.r_[START, known][pairs // len(known)], np.full(len(known), ANY), np.full(len(ended), LAST)]
    words = np.r_[known[pairs % len(known)], known, known[ended]]
    uses = [np.r_[background, singles[0], singles[2][ended]].astype(np.uint32),
            np.r_[target, singles[1], singles[3][ended]].astype(np.uint32)]
    # A frequent word's pairs are spread over a sixteenth of all buckets.
    marked = (before >= START) & (before <= LAST)
    bucket = np.where(marked, words, before % buckets + words % (1 + buckets // 16)) % buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    spans = [(n, i, j) for n, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    packed = {name: [side[order[i:j]].tobytes() for _, i, j in spans]
              for name, side in zip(("before", "word", "background", "target"), (before, words, *uses))}
    return pd.DataFrame({"bucket": [n for n, _, _ in spans], **packed})


def _count_task(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """Packed counts of a task's texts, passed on every ``GROUP`` words, however
    many texts Spark hands over at a time."""
    hashes, held, size = _Hashes(), [], 0
    for texts in _slices(batches):
        words, _, sizes = _encode(texts["text"], hashes)
        if len(words):
            held.append((words, sizes, texts["target"].to_numpy(bool)))
            size += len(words)
        if size >= GROUP:
            yield _pack_counts(held, buckets)
            size = 0
    if held:
        yield _pack_counts(held, buckets)


def _count(rows: DataFrame) -> DataFrame:
    """Uses of every word after every other, as ``before``, ``word``, ``target``
    and ``background``.  Pairs used less than ``LEAST`` times are left out.

    Most pairs are used once, so they travel packed: a task sends each bucket
    one row with all its pairs.  They are sorted by the word before, which
    compresses well, and buckets grow in number with the text.
    """
    buckets = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS

    def merge(packed: pd.DataFrame) -> pd.DataFrame:
        before, words = (np.frombuffer(b"".join(packed[c]), np.int64) for c in ("before", "word"))
        _, at, place = np.unique(_keys(before, words), return_index=True, return_inverse=True)
        background, target = (np.bincount(place, np.frombuffer(b"".join(packed[m]), np.uint32), len(at)).astype(np.int64)
                              for m in ("background", "target"))
        before, words = before[at], words[at]
        kept = (background >= LEAST) | (before == ANY) | (before == LAST)
        return pd.DataFrame({"before": before[kept], "word": words[kept], "target": target[kept],
                             "background": background[kept]})

    packed = rows.mapInPandas(lambda batches: _count_task(batches, buckets),
                              "bucket long, before binary, word binary, background binary, target binary")
    return packed.groupBy("bucket").applyInPandas(merge, "before long, word long, target long, background long")


def train_models(spark: SparkSession, docs: DataFrame, text: str, target: Column) -> ModelPair:
    """Count both models over all of ``docs``; the target model takes the rows
    where ``target`` holds."""
    folder = run_dir(spark, "domain-score")
    counts = _count(docs.select(F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target")))
    counts = materialize(spark, counts, f"{folder}/counts")
    models = ("target", "background")
    known = F.col("background") >= LEAST
    single, last = F.col("before") == ANY, F.col("before") == LAST
    sums = counts.where(single | last).agg(
        F.count_if(single & known).alias("known"),
        *[F.coalesce(F.sum(F.when(which, F.col(m))), F.lit(0)).alias(f"{name}_{m}") for m in models
          for name, which in (("all", single), ("unknown", single & ~known), ("texts", last))]).first()
    # Unknown words count as one word of the vocabulary.
    total = {m: sums[f"all_{m}"] + 0.5 * (sums["known"] + 1) for m in models}
    unknown = {m: (sums[f"unknown_{m}"] + 0.5) / total[m] for m in models}

    words = counts.where(single | last).groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(single, F.col(m))), F.lit(0)).alias(f"uses_{m}") for m in models],
        *[F.coalesce(F.sum(F.when(last, F.col(m))), F.lit(0)).alias(f"last_{m}") for m in models])
    words = materialize(spark, words.where(F.col("uses_background") >= LEAST), f"{folder}/words")
    chance = {m: (F.col(f"uses_{m}") + 0.5) / total[m] for m in models}
    alone = words.select(_key(F.lit(ANY).cast("long"), F.col("word")).alias("key"), F.col("uses_background").alias("uses"),
                         *[F.log(chance[m] / unknown[m]).cast("float").alias(m) for m in models])
    # How often each word has another after it, and how many texts start.
    followed = words.select(F.col("word").alias("before"),
                            *[(F.col(f"uses_{m}") - F.col(f"last_{m}")).alias(f"followed_{m}") for m in models])
    followed = followed.union(spark.range(1).select(F.lit(START).cast("long"),
                                                    *[F.lit(sums[f"texts_{m}"]) for m in models]))
    pairs = counts.where(~single & ~last).join(followed, "before").join(words, "word")
    follow = {m: F.col(m) / F.greatest(F.lit(1), F.col(f"followed_{m}")) for m in models}
    paired = pairs.select(_key(F.col("before"), F.col("word")).alias("key"), F.col("background").alias("uses"),
                          *[F.log1p(BIGRAM * follow[m] / ((1 - BIGRAM) * chance[m])).cast("float").alias(m) for m in models])
    gains = materialize(spark, alone.union(paired), f"{folder}/gains")
    # Only the gains are read from here on, and counts take as much disk.
    for done in ("counts", "words"):
        filesystem, place = open_filesystem(f"{folder}/{done}")
        filesystem.delete_dir(place)
    often = gains.where(F.col("uses") >= FREQUENT * sums["all_background"]).orderBy("key").toPandas()
    return ModelPair(gains.drop("uses"), gains.count(), often["key"].to_numpy(np.int64),
                     often[list(models)].to_numpy(float).T,
                     np.log([(1 - BIGRAM) * unknown[m] for m in models]))


def _look_up(keys: np.ndarray, gains: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``sought`` are among the sorted ``keys``, and their gains."""
    if not len(keys):
        return np.zeros(len(sought), bool), np.empty((2, 0))
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    found = keys[at] == sought
    return found, gains[:, at[found]]


def _pack(keys: np.ndarray) -> bytes:
    """Keys without their low 16 bits, which their bucket all but implies."""
    return keys.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // 6, 8), np.uint8)
    keys[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return keys.view(np.int64).ravel()


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches cut into runs of rows with about ``SLICE`` characters of text."""
    pa.default_memory_pool().release_unused()
    for batch in batches:
        yield from (rows for _, rows in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // SLICE))


def score_texts(docs: DataFrame, models: ModelPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key, ``words``, ``target_loss``, ``background_loss``
    and ``difference``.  Texts without a word have 0 words and null losses.

    Equal texts have equal scores, so sums are kept by a hash of the text.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 + max(chars // BUCKET_CHARS, models.stored // BUCKET_KEYS)
    shared = spark.sparkContext.broadcast((models.frequent, models.frequent_gains))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text's size and frequent gains, and its other keys by bucket."""
        hashes = _Hashes()
        for batch in _slices(batches):
            words, before, sizes = _encode(batch["text"], hashes)
            ids = batch["id"].to_numpy(np.int64)
            owner = np.tile(np.repeat(np.arange(len(ids)), sizes), 2)
            keys = np.r_[_keys(before, words), _keys(ANY, words)]
            found, gains = _look_up(*shared.value, keys)
            sums = [np.bincount(owner[found], g, len(ids)) for g in gains]
            rows = [(int(ids[0] % buckets), ids.tobytes(), None, np.array([sizes, *sums], float).tobytes())]
            owner, keys = owner[~found], keys[~found]
            bucket = keys % buckets
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            owner, keys = ids[owner[order]], keys[order]
            rows += [(b, owner[i:j].tobytes(), _pack(keys[i:j]), None)
                     for b, (i, j) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if i < j]
            yield pd.DataFrame(rows, columns=["bucket", "ids", "keys", "sums"])

    def meet(dealt: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.assign(key=table["key"] & -(1 << 16)).sort_values("key")
        stored, gains = table["key"].to_numpy(np.int64), table[["target", "background"]].to_numpy(float).T
        parts, owners = [np.empty((4, 0))], [np.empty(0, np.int64)]
        for ids, keys, sums in zip(dealt["ids"], dealt["keys"], dealt["sums"]):
            ids = np.frombuffer(ids, np.int64)
            if keys is None:
                own = np.frombuffer(sums, float).reshape(3, -1)
                parts.append(np.vstack([np.ones(len(ids)), own]))
            else:
                found, gained = _look_up(stored, gains, _unpack(keys))
                ids, place = np.unique(ids[found], return_inverse=True)
                parts.append(np.vstack([np.zeros((2, len(ids))), *[np.bincount(place, g, len(ids)) for g in gained]]))
            owners.append(ids)
        copies, words, *sums = np.hstack(parts)
        return pd.DataFrame({"id": np.concatenate(owners), "copies": copies.astype(np.int64),
                             "words": words.astype(np.int64), "target": sums[0], "background": sums[1]})

    named = docs.select(F.col(key), F.xxhash64(text).alias("id"), F.col(text).alias("text"))
    dealt = named.select("id", "text").mapInPandas(deal, "bucket long, ids binary, keys binary, sums binary")
    table = models.gains.withColumn("bucket", F.pmod("key", F.lit(buckets).cast("long")))
    met = dealt.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(
        meet, "id long, copies long, words long, target double, background double")
    sums = met.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("copies", "words", "target", "background")])
    loss = [F.when(F.col("words") > 0, -(float(u) + F.col(m) / F.col("words"))).alias(f"{m}_loss")
            for m, u in zip(("target", "background"), models.unknown)]
    scores = sums.select("id", (F.col("words") / F.col("copies")).cast("long").alias("words"), *loss)
    return (named.select(key, "id").join(scores, "id").drop("id")
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
