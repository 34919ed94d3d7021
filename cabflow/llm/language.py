"""Language identification with bit-sliced n-gram filters.

Every language has a Bloom filter of the character n-grams it is known to
use.  The filters are stored sliced: row ``i`` holds, as one bitmask, bit
``i`` of every language's filter.  Looking an n-gram up is then the AND of a
few rows, and the result names all languages that contain it at once.  A text
belongs to the language that contains the largest share of its n-grams, after
the share expected from false positives alone is taken out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4                    # characters in an n-gram
ROWS_LOG2 = 20              # rows of the sliced filter: 2 ** ROWS_LOG2
PROBES = 3                  # rows looked up for an n-gram
SEGMENT = 1 << 18           # characters hashed at a time
BLANK = 32
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _segments(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``SEGMENT`` characters; longer ones are cut
    into pieces that overlap by an n-gram less one character."""
    owners, pieces, size = [], [], 0
    for owner, text in enumerate(texts):
        text = f" {text or ''} "
        for start in range(0, max(1, len(text) - GRAM + 1), SEGMENT):
            piece = text[start:start + SEGMENT + GRAM - 1].lower()
            owners.append(owner)
            pieces.append(piece)
            size += len(piece)
            if size >= SEGMENT:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def _grams(owners: list[int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray, set[int]]:
    """Hash and owner of every n-gram in the pieces, and the owners that have
    a letter.  Runs of characters other than letters count as one blank
    between words; n-grams that reach over a wider gap are left out."""
    joined = ("  ".join(pieces) + "  ").encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, dtype=np.uint32)
    letter = _letters()[codes]
    ends = np.cumsum([len(p) + 2 for p in pieces])
    counts = np.add.reduceat(letter, np.r_[0, ends[:-1]], dtype=np.int64)
    lettered = {owners[i] for i in np.flatnonzero(counts)}
    codes = np.where(letter, codes, BLANK).astype(np.uint64)
    n = len(codes) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), lettered
    gap = ~letter[:-1] & ~letter[1:]
    whole = ~gap[:n]
    hashed = codes[:n].copy()
    for k in range(1, GRAM):
        hashed *= np.uint64(0x100000001B3)
        hashed += codes[k:k + n]
        if k < GRAM - 1:
            whole &= ~gap[k:k + n]
    at = np.flatnonzero(whole)
    piece = np.searchsorted(ends, at, side="right")
    inside = at + GRAM <= ends[piece] - 2
    at, piece = at[inside], piece[inside]
    hashed = hashed[at]
    hashed *= np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    return hashed, np.asarray(owners, np.int64)[piece], lettered


def _probe(hashed: np.ndarray, probe: int) -> np.ndarray:
    return ((hashed >> np.uint64(ROWS_LOG2 * probe)) & np.uint64((1 << ROWS_LOG2) - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, their sliced filters (one array for each 64 languages) and
    the chance that a language's filter reports an n-gram it never saw."""

    languages: tuple[str, ...]
    slices: tuple[np.ndarray, ...]
    false_positive: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters over the n-gram hashes of each language."""
        languages = tuple(sorted(grams))
        slices = tuple(np.zeros(1 << ROWS_LOG2, np.uint64) for _ in range(0, len(languages), 64))
        rates = np.zeros(len(languages))
        for i, language in enumerate(languages):
            hashed = grams[language].astype(np.uint64)
            rows = np.unique(np.concatenate([_probe(hashed, p) for p in range(PROBES)]))
            slices[i // 64][rows] |= np.uint64(1 << (i % 64))
            rates[i] = (len(rows) / (1 << ROWS_LOG2)) ** PROBES
        return cls(languages, slices, rates)

    def shares(self, texts: Iterable[str | None], count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text, every language's share of its n-grams (corrected for
        false positives), and whether the text has a letter."""
        hits = np.zeros((count, len(self.languages)))
        total = np.zeros(count)
        lettered = np.zeros(count, bool)
        for owners, pieces in _segments(texts):
            hashed, owner, found = _grams(owners, pieces)
            lettered[list(found)] = True
            total += np.bincount(owner, minlength=count)
            rows = [_probe(hashed, p) for p in range(PROBES)]
            for word, table in enumerate(self.slices):
                mask = table[rows[0]]
                for r in rows[1:]:
                    mask &= table[r]
                for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                    has = (mask >> np.uint64(i % 64)) & np.uint64(1)
                    hits[:, i] += np.bincount(owner, weights=has, minlength=count)
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.false_positive) / (1 - self.false_positive), 0, 1), lettered

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score of each text.  Ties go to the language that
        sorts first; a text that is null or has no letter is ``und``."""
        if not len(texts) or not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        shares, lettered = self.shares(texts, len(texts))
        best = shares.argmax(axis=1)
        return pd.DataFrame({
            "lang_pred": np.where(lettered, np.asarray(self.languages, object)[best], UNKNOWN),
            "score": np.where(lettered, shares[np.arange(len(best)), best], 0.0),
        })


def train_filters(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  texts_per_language: int = 1000, least_share: float = 1e-5,
                  least_ratio: float = 0.2) -> LanguageFilters:
    """Learn the filters from labelled texts.

    About ``texts_per_language`` whole texts of each language are read, chosen
    by a hash of ``key``; the filters' size depends on that bound and not on
    the table.  An n-gram enters a language's filter if it makes up at least
    ``least_share`` of the language's n-grams and is at least ``least_ratio``
    times as common there as in the language that uses it most, which keeps
    wrongly labelled texts from mattering.  Rows with a null text or language
    teach nothing; without any labelled row every text is ``und``.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).cast("string").alias("key"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.coalesce("key", F.lit(""))), F.lit(1_000_000)) / 1e6
    chance = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    sample = rows.where(draw < chance[F.col("lang")]).select("lang", "text")

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for owners, pieces in _segments(texts):
                    grams, uses = np.unique(_grams(owners, pieces)[0], return_counts=True)
                    if len(grams):
                        yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "uses": uses})

    uses = (sample.mapInPandas(count_grams, "lang string, gram long, uses long")
            .groupBy("gram", "lang").agg(F.sum("uses").alias("uses")))
    totals = {r["lang"]: r["uses"] for r in uses.groupBy("lang").agg(F.sum("uses").alias("uses")).collect()}
    if not totals:
        return LanguageFilters.build({name: np.empty(0, np.int64) for name in sizes})
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    # At most 1 / least_share n-grams of a language reach that share.
    common = uses.withColumn("share", F.col("uses") / total[F.col("lang")]).where(F.col("share") >= least_share)
    grams = common.select("lang", "gram", "share").toPandas()
    most = grams.groupby("gram")["share"].transform("max")
    grams = grams[grams["share"] >= least_ratio * most]
    return LanguageFilters.build({name: grams.loc[grams["lang"] == name, "gram"].to_numpy() for name in sizes})


def identify(filters: LanguageFilters, spark, text: Column) -> Column:
    """Struct column ``(lang_pred, score)`` of a text column; whole texts are read."""
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return judge(text)
