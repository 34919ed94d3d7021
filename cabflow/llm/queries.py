"""The operators applied to whole tables of a data folder.

Each function takes the session and the folder, reads every row and returns
one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (archives, close_vectors, decontaminate, domain_score, language, licenses, mixing,
                         neighbours, phrases, resampling, simhash, tokens)
from cabflow.llm.urls import Rule, judge_urls
from cabflow.operators.joins import checked_broadcast
from cabflow.session import run_dir
from cabflow.sources.sinks import materialize
from cabflow.sources.tables import table_path

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def training_part(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents, by a checksum of their id; the language
    model learns from these and is measured on the others."""
    return docs.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out`` (not learned
    from), ``lang_pred`` (``und`` without a letter) and ``score`` (0 to 1)."""
    docs = read(spark, data_dir, "documents")
    filters = language.train_filters(training_part(docs))
    judged = docs.select("doc_id", held_out().alias("held_out"),
                         language.identify(filters, spark, F.col("text")).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.*")


def question_items(benchmark: DataFrame) -> DataFrame:
    """Benchmark texts as question and answer; the last sentence is the answer.

    It begins after the last ``.``, ``!`` or ``?`` that white space and then a
    word follow.  Without one, the whole text is the answer.
    """
    last = r"(?s)^(.*[.!?]\s+(?=.*[\p{L}\p{N}]))?(.*)$"
    return benchmark.select("item_id", F.regexp_extract("text", last, 1).alias("question"),
                            F.regexp_extract("text", last, 2).alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``; a row for each such pair."""
    docs, found = read(spark, data_dir, "documents"), None
    for index in decontaminate.build_indexes(question_items(read(spark, data_dir, "benchmark"))):
        leaks = docs.select("doc_id", F.explode(decontaminate.leaks(spark, index, F.col("text"))).alias("leak"))
        found = leaks if found is None else found.union(leaks)
    return found.select("doc_id", "leak.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's ``host``, ``path``, longest fitting ``rule`` and ``verdict``."""
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``,
    ``source_size``, ``target`` and ``taken``, all in words.  Documents without
    an id have a row each."""
    docs = mixing.with_own_keys(read(spark, data_dir, "documents").select("doc_id", "text", "source"), "own")
    sizes, pieces = mixing.mix_sources(docs, key="own")
    taken = pieces.groupBy("doc").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, arc_files: DataFrame) -> DataFrame:
    """Convert ARC files of numbered pages to WARC and read the archives back:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the page whose payload a revisit shares)."""
    folder = run_dir(spark, "archives")
    archives.convert_archives(spark, arc_files, f"{folder}/warc", rank_field="X-Page-Id")
    records = archives.read_archives(spark, f"{folder}/warc")
    number = F.regexp_extract(F.decode("head", "UTF-8"), r"(?im)^X-Page-Id: *(\d+)", 1).cast("long")
    records = materialize(spark, records.withColumn("page_id", number).drop("head"), f"{folder}/records")
    kept = records.where("type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("bytes"))
    return records.join(kept, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("first").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash (16 hex digits) and near-duplicate group."""
    found = simhash.near_duplicates(spark, read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and read them back: ``doc_id``,
    ``start``, ``n_tokens`` and ``ids_crc32``.  The tokenizer comes from
    ``tokenizer_dir``, or the folder that ``TOKENIZER_DIR`` names."""
    return written_tokens(spark, read(spark, data_dir, "documents"), tokenizer_dir)


def written_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    folder = run_dir(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens.write_tokens(spark, docs, folder, tokenizer, END_ID)
    return tokens.read_tokens(spark, folder).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                                    F.crc32("ids").alias("ids_crc32"))


def file_licences(files: DataFrame) -> DataFrame:
    """Licence of every file of a tree: ``doc_id``, ``path``, ``licence``,
    ``score`` and ``licence_path``."""
    return licenses.scan_licences(files)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like
    the corpus: ``doc_id``, ``words``, both losses and their ``difference``."""
    docs = read(spark, data_dir, "documents")
    good = (read(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
            .select("doc_id", F.lit(True).alias("good")).distinct())
    marked = docs.select("doc_id", "text").join(checked_broadcast(good), "doc_id", "left")
    models = domain_score.train_models(spark, marked, "text", F.col("good"))
    return domain_score.score_texts(docs, models)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language: ``lang``, ``rank``, ``phrase``,
    its count ``a``, its parts' ``l`` and ``r``, the language's words ``n``, ``score``."""
    return phrases.mine_phrases(spark, read(spark, data_dir, "documents"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that read like the benchmark more
    likely: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``."""
    return resampling.resample(spark, read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the vectors of each label: ``vec_id``, ``n_links``,
    ``component_id`` and ``kept``."""
    return close_vectors.near_copies(spark, read(spark, data_dir, "embeddings"))
