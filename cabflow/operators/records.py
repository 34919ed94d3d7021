"""Small record jobs: adult filter, tokeniser, word counts and account alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.text import person_line, space_tokens
from cabflow.functions.time import hour_start


def filter_adults(persons: DataFrame, min_age: int = 18) -> DataFrame:
    """Persons aged ``min_age`` or more (null ages dropped), with their text line."""
    return persons.where(F.col("age") >= min_age).select("person_id", "age", "name", person_line().alias("line"))


def tokenize(lines: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per space-separated token: line id, 0-based position, token.

    ``posexplode`` of a built-in split, so it stays in generated code; a line
    of thousands of words simply yields thousands of rows in the same task.
    """
    return lines.select(F.col(id_col).alias("line_id"),
                        F.posexplode(space_tokens(F.col(text_col))).alias("pos", "token"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """How often each token occurs across all lines (empty token included).

    Counting combines map-side, so a very frequent word is summed inside each
    task before the shuffle.
    """
    tokens = lines.select(F.explode(space_tokens(F.col(text_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_keys(keyed: DataFrame, k: int = 100, value_col: str = "value") -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts.

    Exact counts (map-side combined), then a top-k that keeps only ``k`` rows
    per task before merging; ties resolve by key text.
    """
    counts = (keyed.where(F.col(value_col).isNotNull()).groupBy(value_col)
              .agg(F.count(F.lit(1)).alias("est_count")))
    return counts.orderBy(F.col("est_count").desc(), F.col(value_col).asc()).limit(k)


def account_alerts(transactions: DataFrame) -> DataFrame:
    """One alert per transaction, carrying the account id; no rule, no state."""
    return transactions.select(F.col("account_id").alias("id"))


def alerts_per_account(transactions: DataFrame) -> DataFrame:
    """Number of alerts (transactions) per account."""
    return transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))


def distinct_accounts_per_hour(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact transaction count and a HyperLogLog++ estimate of
    distinct accounts (relative standard deviation ``rsd``)."""
    return (transactions.groupBy(hour_start("txn_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.approx_count_distinct("account_id", rsd).alias("accounts")))
