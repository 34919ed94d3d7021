"""Prepare a text corpus for training, stage by stage.

``run`` sends the ``documents`` table of a folder through ``STAGES``.  Each
stage takes the session, what the stage before it kept, and the folder of
tables; its result is written to the shared folder and read again by the next.
A stage sets the session up itself, so it also runs alone: the settings bound
how many bytes of text a Python worker is handed at once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontaminate, language, mixing, simhash
from cabflow.llm.phrases import Presence
from cabflow.llm.queries import read, question_items, training_part, written_tokens
from cabflow.session import configure, run_dir
from cabflow.sources.sinks import materialize

LEAST_SHARE = 0.1           # least share of a text's n-grams that its language knows
SHORT = 20                  # characters below which that share says little


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter or in none of the languages learned."""
    configure(spark)
    filters = language.train_filters(training_part(docs))
    judged = docs.withColumn("_judged", language.identify(filters, spark, F.col("text")))
    return judged.where((F.col("_judged.lang_pred") != language.UNKNOWN)
                        & ((F.col("_judged.score") >= LEAST_SHARE) | (F.length("text") < SHORT))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id stay, as no decision can name them.  A table of bits
    tells which ids may have to go.  Only documents with such an id are looked up,
    so most texts stay where they are, however many documents there are.
    """
    configure(spark)
    groups = simhash.near_duplicates(spark, docs).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(F.count_if(F.expr("doc_id = component_id")).alias("kept"))
    ids = materialize(spark, ids, f"{run_dir(spark, 'kept')}/ids")
    gone = ids.where("kept = 0").select("doc_id")
    suspects = spark.sparkContext.broadcast(Presence(gone.select(F.xxhash64("doc_id").alias("mark"))))

    @F.pandas_udf("boolean")
    def suspect(marks: pd.Series) -> pd.Series:
        return pd.Series(suspects.value.test(marks.to_numpy("int64").view("uint64")))

    doubtful = suspect(F.xxhash64("doc_id"))
    docs = docs.where(~doubtful).union(docs.where(doubtful).join(gone, "doc_id", "left_anti").select(*docs.columns))
    # Rows that repeat an id and its text are copies too; without any, no text is moved.
    if not ids.where("kept > 1").take(1):
        return docs
    named = docs.where("doc_id IS NOT NULL").withColumn("_print", simhash.fingerprints(F.col("text"), 3))
    return named.dropDuplicates(["doc_id", "_print"]).drop("_print").union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    configure(spark)
    kept = docs
    for index in decontaminate.build_indexes(question_items(read(spark, data_dir, "benchmark"))):
        kept = kept.where(F.size(decontaminate.leaks(spark, index, F.col("text"))) == 0)
    return kept


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's words as often as its weight asks for; a document
    taken more than once has a row for each time."""
    configure(spark)
    keyed = mixing.with_own_keys(docs, "_own")
    sizes, pieces = mixing.mix_sources(keyed, key="_own")
    mixed = mixing.mixed_texts(keyed, sizes, pieces, key="_own").select(*docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the texts as token-id files; one row per text read back."""
    configure(spark)
    return written_tokens(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``documents`` through all stages; the last one's rows come back."""
    folder, docs = run_dir(spark, "corpus"), read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
