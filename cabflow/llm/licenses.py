"""Licences of files, from their own notices or the nearest licence file.

A file's SPDX tag names its licence.  Without one, lines are compared with the
notices of known licences by the cosine of their TF-IDF vectors, and so are
stretches of words, across lines, with notices, standard headers and full
licence texts; three words in a row shared with one say where to compare.  A file without a notice of its own inherits
from the licence file in its directory or the nearest one above it, found by
joining each directory's ancestors to the directories that have one.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.sinks import materialize

# Usual notices of common licences.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License v3.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved."],
}
_GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "General Public License as published by the Free Software Foundation; either version {} of the License, "
        "or (at your option) any later version.")
# Headers that the licences ask for in each file.
HEADERS = {
    "AGPL-3.0": [_GNU.format("Affero", "3")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "GPL-2.0": [_GNU.format("", "2")],
    "GPL-3.0": [_GNU.format("", "3")],
    "LGPL-2.1": [_GNU.format("Lesser", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser", "3")],
}
RESERVED = "proprietary"    # open licences often follow these words, so any other licence wins
PLACES = 8                  # places where a text is looked for
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-._].*)?$"
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def terms(line: str) -> Counter:
    return Counter(_WORD.findall(line.lower()))


def licence_texts() -> dict[str, list[str]]:
    """Notices, headers and full text of every known licence."""
    texts = defaultdict(list)
    for known in (NOTICES, HEADERS):
        for name, parts in known.items():
            texts[name] += parts
    for file in resources.files("cabflow.llm").joinpath("licence_texts").iterdir():
        texts[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return dict(texts)


class NoticeMatcher:
    """TF-IDF vectors of licence notices and of longer licence texts."""

    def __init__(self, notices: dict[str, list[str]], stretches: dict[str, list[str]], texts: int, uses: dict[str, int],
                 threshold: float):
        self.idf = {t: math.log((1 + texts) / (1 + uses.get(t, 0))) + 1
                    for ns in [*notices.values(), *stretches.values()] for n in ns
                    for t in terms(n)}
        self.rarest = math.log(1 + texts) + 1
        self.threshold = threshold
        self.notices = [(name, self.vector(terms(n))) for name, ns in sorted(notices.items()) for n in ns]
        # A line can only reach the threshold with one of these terms: without
        # a notice's heaviest terms, the others are too light.
        self.anchors = set()
        for _, vector in self.notices:
            rest = 1.0
            for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
                if rest < threshold ** 2:
                    break
                self.anchors.add(term)
                rest -= weight ** 2
        self.anchor = re.compile("|".join(map(re.escape, sorted(self.anchors))), re.I)
        self.stretches = []
        self.places = defaultdict(list)     # three words: stretches that have them, and where
        for name, text in ((name, t) for name, ts in sorted(stretches.items()) for t in ts):
            words = _WORD.findall(text.lower())
            # The rarest three words of each part of the text.
            weight = [sum(self.idf[w] for w in words[i:i + 3]) for i in range(len(words) - 2)]
            step = max(1, -(-len(weight) // PLACES))
            for start in range(0, len(weight), step):
                at = max(range(start, min(start + step, len(weight))), key=weight.__getitem__)
                self.places[tuple(words[at:at + 3])].append((len(self.stretches), at))
            self.stretches.append((name, len(words), self.vector(Counter(words))))

    def vector(self, bag: Counter) -> dict[str, float]:
        weights = {t: n * self.idf.get(t, self.rarest) for t, n in bag.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """Licence that the text's tag names, or else licence and cosine of its
        best line or stretch, or nulls if none reaches the threshold.  Ties go
        to the licence that sorts first."""
        if tag := _TAG.search(text or ""):
            return tag[1], 1.0
        found: dict[str, float] = defaultdict(float)
        position = 0
        while text and (hit := self.anchor.search(text, position)):
            start, end = text.rfind("\n", 0, hit.start()) + 1, text.find("\n", hit.end())
            position = len(text) if end < 0 else end
            self._compare(terms(text[start:position]), self.notices, found)
        words = _WORD.findall((text or "").lower())
        places = {(number, max(0, i - at)) for i, three in enumerate(zip(words, words[1:], words[2:]))
                  if three in self.places for number, at in self.places[three]}
        for number, start in places:
            name, size, vector = self.stretches[number]
            self._compare(Counter(words[start:start + size]), [(name, vector)], found)
        near = [(name == RESERVED, -round(score, 12), name) for name, score in found.items() if score >= self.threshold]
        return (min(near)[2], found[min(near)[2]]) if near else (None, None)

    def _compare(self, bag: Counter, known: list[tuple[str, dict[str, float]]], found: dict[str, float]) -> None:
        there = self.vector(bag)
        for name, vector in known:
            found[name] = max(found[name], sum(w * there.get(t, 0.0) for t, w in vector.items()))


def build_matcher(files: DataFrame, text: str = "text", notices: dict[str, list[str]] | None = None,
                  threshold: float = 0.8) -> NoticeMatcher:
    """Matcher whose weights come from how many of all texts use each term."""
    stretches = notices or licence_texts()
    notices = notices or NOTICES
    vocabulary = frozenset(t for ns in stretches.values() for n in ns for t in terms(n))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                uses[""] += 1
                uses.update(vocabulary.intersection(w.strip(".,;:") for w in set((value or "").lower().split())))
        if uses:
            yield pd.DataFrame({"term": list(uses), "texts": list(uses.values())})

    counted = (files.select(F.col(text).alias("text")).mapInPandas(count, "term string, texts long")
               .groupBy("term").agg(F.sum("texts").alias("texts")).collect())
    uses = {r["term"]: r["texts"] for r in counted}
    return NoticeMatcher(notices, stretches, uses.pop("", 0), uses, threshold)


def scan_licences(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
                  threshold: float = 0.8) -> DataFrame:
    """One row per file: its key and path, ``licence``, ``score`` and
    ``licence_path``, the file that the licence comes from.

    A file's own notice wins.  Otherwise the nearest directory at or above it
    with a licence file decides; of several there, that with the best score,
    then the first path.  If no licence is recognised there, ``licence`` and
    ``score`` are null and ``licence_path`` is that file.  Without either, and for a null path without a notice
    of its own, the three columns are null.  Whole texts are searched.
    """
    spark = files.sparkSession
    shared = spark.sparkContext.broadcast(build_matcher(files, text, threshold=threshold))

    @F.pandas_udf("licence string, score double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.best(t) for t in texts], columns=["licence", "score"]).astype(
            {"licence": object, "score": "float64"})

    found = files.select(F.col(key).alias("key"), F.col(path).alias("path"), match(F.col(text)).alias("own"))
    found = found.select("key", "path", F.regexp_replace("path", r"/?[^/]*$", "").alias("folder"), "own.*")
    found = materialize(spark, found, f"{run_dir(spark, 'licences')}/own")

    is_licence = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    best = F.min(F.struct(F.coalesce(-F.col("score"), F.lit(1.0)).alias("order"), "path", "licence", "score"))
    holders = found.where(is_licence).groupBy("folder").agg(best.alias("from"))

    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = found.select("folder").where("folder is not null").distinct()
    nearest = (folders.select(F.col("folder").alias("below"), F.posexplode(F.array_distinct(above)).alias("depth", "folder"))
               .join(holders, "folder").groupBy("below").agg(F.max_by("from", "depth").alias("from")))
    joined = found.join(nearest, found["folder"] == nearest["below"], "left")
    own = F.col("licence").isNotNull()
    return joined.select(F.col("key").alias(key), found["path"],
                         F.coalesce("licence", "from.licence").alias("licence"),
                         F.coalesce("score", "from.score").alias("score"),
                         F.when(own, found["path"]).otherwise(F.col("from.path")).alias("licence_path"))
