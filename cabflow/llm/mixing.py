"""Mix sources to target weights.

The words of a source, laid end to end, are packed into blocks of a fixed
length.  The mix is a run of output shards, each with a fixed number of slots.
A multinomial draw per shard says how many of its slots each source fills; the
slots of a source, counted through all shards, run through a pseudorandom
permutation of its block numbers, pass after pass, and are joined to the
blocks by number.  A source's words are thus taken evenly: every block once
before any is taken twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 20      # about 130 million words
TASK_SLOTS = 1 << 19
BUCKET_DOCS = 5_000        # documents whose words one task lays end to end


@dataclass(frozen=True)
class Quota:
    """A source's size and target in words, its blocks and the slots it fills."""

    source: str | None
    size: int
    target: float
    blocks: int
    slots: int


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                 most: float = 2.0, block_words: int = BLOCK_WORDS) -> list[Quota]:
    """Quotas of all sources, in code point order with null last.

    ``share`` of all words is dealt out by ``weights``, which repeat along the
    sources.  No target goes above ``most`` times its source's size; what is
    over goes to the others by weight until none is above.
    """
    sizes = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    size = np.array([n for _, n in sizes], float)
    full = size == 0
    target = np.zeros(len(sizes))
    while not full.all():
        left = share * size.sum() - most * size[full].sum()
        target = np.where(full, most * size, left * weight / weight[~full].sum())
        above = ~full & (target > most * size)
        if not above.any():
            break
        full |= above
    target = np.minimum(target, most * size)
    blocks = np.ceil(size / block_words)
    slots = np.minimum(np.floor(most * blocks), np.rint(target * blocks / np.maximum(size, 1)))
    return [Quota(name, n, float(t), int(b), int(s)) for (name, n), t, b, s in zip(sizes, target, blocks, slots)]


def shard_counts(quotas: list[Quota], seed: int, shard_slots: int = SHARD_SLOTS) -> np.ndarray:
    """Slots of each source (columns) in each output shard (rows).

    Each row is a multinomial draw by what the sources have left to fill, so
    every shard has the mix's weights and every source ends on its quota.
    """
    draw = np.random.default_rng(seed)
    left = np.array([q.slots for q in quotas], np.int64)
    shards = []
    while left.sum():
        counts = np.zeros_like(left)
        while (open_slots := min(shard_slots, int(left.sum())) - int(counts.sum())) > 0:
            rest = left - counts
            counts += np.minimum(rest, draw.multinomial(open_slots, rest / rest.sum()))
        shards.append(counts)
        left = left - counts
    return np.array(shards, np.int64).reshape(len(shards), len(quotas))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of ``range(size)``, chosen by ``key``.

    A Feistel network shuffles the smallest square power of two that holds
    ``size``; numbers outside ``size`` walk on until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, key, size = index.astype(np.uint64), key.astype(np.int64).view(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        low, high = value[todo] & mask[todo], value[todo] >> half[todo]
        for turn in range(4):
            mixed = (low + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ ((mixed >> np.uint64(29)) & mask[todo]), low
        value[todo] = (high << half[todo]) | low
        todo = todo[value[todo] >= size[todo]]
    return value.astype(np.int64)


def _laid_out(docs: DataFrame) -> DataFrame:
    """Add ``first``, the number of the source's words before each document.

    Sources are cut into buckets of documents, so a task adds up one bucket
    however large the source is, and then the buckets' totals.
    """
    buckets = 1 + docs.count() // BUCKET_DOCS
    spread = docs.withColumn("bucket", F.pmod(F.xxhash64("doc"), F.lit(buckets)))
    totals = spread.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("place", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("place", "bucket").orderBy("doc").rowsBetween(Window.unboundedPreceding, -1)
    return (spread.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(totals, ["place", "bucket"])
            .select("place", "doc", "size", (F.col("base") + F.col("ahead")).alias("first")))


def _slots(spark: SparkSession, quotas: list[Quota], seed: int, shard_slots: int) -> DataFrame:
    """Every slot of the mix: ``shard``, ``slot`` within its source, ``pass``
    and the number of the block that fills it."""
    counts = shard_counts(quotas, seed, shard_slots)
    begin = np.vstack([np.zeros((1, len(quotas)), np.int64), np.cumsum(counts, axis=0)])
    shard, place = np.nonzero(counts)
    runs = pd.DataFrame({"shard": shard, "place": place, "begin": begin[shard, place], "count": counts[shard, place],
                         "blocks": np.array([q.blocks for q in quotas], np.int64)[place]})
    table = spark.createDataFrame(runs, "shard int, place int, begin long, count long, blocks long")

    @F.pandas_udf("long")
    def block(place: pd.Series, slot: pd.Series, blocks: pd.Series) -> pd.Series:
        turn, index = np.divmod(slot.to_numpy(), blocks.to_numpy())
        key = (place.to_numpy().astype(np.int64) << 32) + turn + seed * 1_000_003
        return pd.Series(permute(index, blocks.to_numpy(), key))

    slots = table.repartition(1 + int(counts.sum()) // TASK_SLOTS).select(
        "shard", "place", "blocks", F.explode(F.sequence("begin", F.col("begin") + F.col("count") - 1)).alias("slot"))
    return slots.select("shard", "place", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
                        block("place", "slot", "blocks").alias("block"))


def with_own_keys(docs: DataFrame, own: str, key: str = "doc_id") -> DataFrame:
    """Add the column ``own``, a key (``id``, ``row``) that is never null.

    Rows with an id share ``row`` 0 and are told apart by the id.  Each row
    without one gets a number of its own; these rows are written once to the
    shared folder, so that they keep it however often they are read.
    """
    spark = docs.sparkSession
    missing = F.col(key).isNull()
    numbered = docs.where(missing).withColumn(own, F.struct(F.col(key).alias("id"),
                                                            (F.monotonically_increasing_id() + 1).alias("row")))
    numbered = materialize(spark, numbered, f"{run_dir(spark, 'mix')}/without-id")
    named = docs.where(~missing).withColumn(own, F.struct(F.col(key).alias("id"), F.lit(0).cast("long").alias("row")))
    return named.unionByName(numbered)


def mix_sources(docs: DataFrame, seed: int = 1, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, shard_slots: int = SHARD_SLOTS) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and the pieces of them that the mix takes.

    Sizes: ``doc``, ``size``, ``source_size`` and ``target`` (of its source).
    Pieces: ``shard`` and ``slot`` that a block fills, ``pass`` (0 when the
    source is used for the first time), and ``doc``, ``start`` and ``words``
    of each document's part of the block.

    Runs with the same input and seed agree.  A null source is a source; texts
    without a word have no piece.  Rows with equal keys are one document, with the
    size of the longest; so are rows with a null key, which ``with_own_keys``
    tells apart.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mix")
    sizes = docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes = sizes.groupBy("doc").agg(F.min("source").alias("source"), F.max("size").alias("size"))
    sizes = materialize(spark, sizes, f"{folder}/sizes")
    # One row per source; sources are few enough to be weighted one by one.
    totals = [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    quotas = target_words(totals, weights, share, most)
    table = spark.createDataFrame([(i, q.source, q.size, q.target) for i, q in enumerate(quotas)],
                                  "place int, name string, source_size long, target double")
    placed = sizes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
    numbered = _laid_out(placed.select("place", "doc", "size").where("size > 0"))
    last = F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)
    parts = numbered.select("*", F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), last)).alias("block"))
    begin = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    parts = parts.select("place", "block", "doc", (begin - F.col("first")).alias("start"), (end - begin).alias("words"))
    # Spark can't foresee how many rows the slots make and would broadcast them.
    pieces = _slots(spark, quotas, seed, shard_slots).hint("merge").join(parts, ["place", "block"])
    return (placed.select("doc", "size", "source_size", "target"),
            pieces.select("shard", "slot", "pass", "doc", "start", "words"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of ``text`` in each span (first word and number of words), with
    the white space between them; spans that do not touch go on new lines."""
    words = [m.span() for m in re.finditer(WORD, text)]
    merged: list[list[int]] = []
    for start, count in sorted(spans):
        if merged and merged[-1][1] == start:
            merged[-1][1] += count
        else:
            merged.append([start, start + count])
    return "\n".join(text[words[a][0]:words[min(b, len(words)) - 1][1]] for a, b in merged if a < len(words))


def mixed_texts(docs: DataFrame, sizes: DataFrame, pieces: DataFrame, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` as the mix takes them: a row for each pass that takes words of a
    document, whose text is what that pass takes.  A document taken whole keeps
    its text as it is; one that is not taken has no row."""
    taken = pieces.groupBy("doc", "pass").agg(F.collect_list(F.struct("start", "words")).alias("_spans"),
                                              F.sum("words").alias("_taken"))
    sizes = sizes.select(F.col("doc").alias("_doc"), "size")
    taken = taken.join(sizes, F.col("doc").eqNullSafe(F.col("_doc"))).select(
        "_doc", F.when(F.col("_taken") < F.col("size"), F.col("_spans")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None or t is None else cut_words(t, [(x["start"], x["words"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    part = cut(F.when(F.col("_spans").isNotNull(), F.col(text)), F.col("_spans"))
    return (docs.join(taken, docs[key].eqNullSafe(taken["_doc"])).withColumn(text, F.coalesce(part, text))
            .select(*docs.columns))
