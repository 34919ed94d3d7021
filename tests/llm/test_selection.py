"""Phrase mining, resampling and near copies of vectors against plain versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import close_vectors, phrases, queries, resampling

ODD_TEXTS = [None, "", " \t ", "...;;", "New  York,new\tyork! New York", "Ünï\x00code ß\x1cx", "a" * 300, "7 up 7 up 7 up"]
WORDS = ["river", "Stone", "garden", "New York", "of the", "quiet,", "x.", "Straße"]


def texts(seed, count, words=40):
    draw = random.Random(seed)
    return [" ".join(draw.choice(WORDS) for _ in range(draw.randrange(words))) for _ in range(count)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def clashing(spark, data, schema):
    """Rows with columns that are named like those the operators add."""
    extra = ["id", "uses", "rank", "score", "node", "size", "_row"]
    return spark.createDataFrame(data, schema).select("*", *[F.lit(1).alias(c) for c in extra])


# Phrase mining

def plain_phrases(docs, longest, least, covered, top):
    uses, total, found = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                uses[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, count in uses.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in often.items():
            holders = [b for p, b in often.items() if len(p) > len(phrase)
                       and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * b >= covered * a for b in holders):
                score, _, l, r = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]],
                                      count[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("longest, held", [(4, 1 << 21), (2, 64), (5, 64)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, held):
    monkeypatch.setattr(phrases, "HELD", held)
    data = [("aa", t) for t in texts(1, 60)] + [(None, t) for t in texts(2, 40)] + [("bb", t) for t in ODD_TEXTS * 5]
    docs = clashing(spark, data, "lang string, text string")
    found = phrases.mine_phrases(spark, docs, longest=longest, least=5, top=30)
    assert rows(found) == plain_phrases(data, longest, 5, 80, 30)


def test_another_seed_gives_other_ids():
    first, second = phrases.WordIds(1), phrases.WordIds(2)
    assert first[b"river"] != second[b"river"] and first.language("aa") != first.language("bb")
    assert first[b"."] == second[b"."] == 0


def test_no_documents_have_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(spark, none).count() == 0


@pytest.mark.parametrize("words", [2, 3, 4])
@pytest.mark.parametrize("shards", [1, 16, 1 << 16])
def test_filters_keep_every_key_and_count(words, shards):
    draw = np.random.default_rng(words)
    keys = draw.integers(1, 6, (words, 4000)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys[:, :500] = keys[:, :1]
    plain = Counter(map(tuple, keys.T.tolist()))
    halves = [phrases.QuotientFilter.of(keys[:, :2000]), phrases.QuotientFilter.of(keys[:, 2000:])]
    parts = [phrases.QuotientFilter.unpack(words, shard, shards, packed) for half in halves for shard, packed in half.pack(shards)]
    whole = phrases.QuotientFilter.merge(parts)
    assert dict(zip(map(tuple, phrases.restore(whole.lanes).T.tolist()), whole.counts.tolist())) == plain


def test_keys_with_an_equal_first_lane_stay_apart():
    lanes = np.array([[7, 7, 7, 7], [2, 1, 2, 1]], np.uint64)
    merged = phrases.QuotientFilter.merge([phrases.QuotientFilter(lanes, np.array([1, 10, 100, 1000]))])
    assert merged.lanes.tolist() == [[7, 7], [1, 2]] and merged.counts.tolist() == [1010, 101]


# Resampling

def plain_draw(docs, target, longest, buckets, percent, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    docs = [(key, *features(t)) for key, t in docs]
    s, t = Counter(b for *_, f in docs for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [floor(1000 * log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    scored = []
    for key, words, found in docs:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((noise + 0.5) / 4294967296)))
        scored.append((-score, key is None, key, words >= least, len(found), weight))
    drawn, wanted, result = 0, percent * sum(r[3] for r in scored) // 100, []
    for down, _, key, enough, size, weight in sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0)):
        drawn += enough
        result.append((key, size, weight, -down, drawn if enough and drawn <= wanted else None))
    return sorted(result, key=repr)


@pytest.mark.parametrize("longest, segment", [(1, 7), (1, 1 << 14), (3, 7)])
def test_the_draw_equals_one_plain_sort(spark, monkeypatch, longest, segment):
    monkeypatch.setattr(resampling, "SEGMENT", segment)
    monkeypatch.setattr(resampling, "SLICE", 50)
    data = list(enumerate(texts(3, 150) + ODD_TEXTS)) + [(3, texts(3, 4)[3])] * 30 + [(None, "river of the quiet stone " * 9)] * 3
    target = texts(4, 5) + [None]
    docs = clashing(spark, data, "doc_id long, text string").repartition(5)
    found = resampling.resample(spark, docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40,
                                least_words=10, longest=longest, buckets=50)
    assert rows(found) == plain_draw(data, target, longest, 50, 40, 10)


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two " * 20), (2, None)], "doc_id long, text string")
    assert resampling.resample(spark, none, some).count() == 0
    assert {r.rank for r in resampling.resample(spark, some, none, percent=100).collect()} == {1, None}


# Near copies of vectors

def plain_groups(data, cosine):
    unit, result = {}, []
    for i, (key, vector, label) in enumerate(data):
        plain = np.array([np.nan if v is None else v for v in vector or []], float)
        if key is not None and label is not None and len(plain) and np.isfinite(plain).all() and plain.any():
            unit[i] = plain / np.linalg.norm(plain)
    near = {i: [j for j in unit if data[i][2] == data[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine
                and i != j] for i in unit}
    for i, (key, *_) in enumerate(data):
        seen, ahead = {i}, [i]
        while ahead:
            ahead = [j for a in ahead for j in near.get(a, []) if j not in seen and not seen.add(j)]
        least = min((data[j][0] for j in seen if data[j][0] is not None), default=None)
        result.append((key, len(near.get(i, [])), least, key == least))
    return sorted(result, key=repr)


@pytest.mark.parametrize("cosine", [0.98, 0.9])
@pytest.mark.parametrize("chunk, cell", [(2048, 1024), (40, 5)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, cosine, chunk, cell):
    monkeypatch.setattr(close_vectors, "CHUNK", chunk)
    monkeypatch.setattr(close_vectors, "CELL", cell)
    draw = np.random.default_rng(5)
    data = []
    for size in (3, 20):
        for centre in draw.standard_normal((12, size)):
            crowd = centre + draw.standard_normal((draw.integers(1, 40), size)) * draw.choice([0.02, 0.1, 0.25])
            data += [((len(data) + i) * 7 % 1009, v.tolist(), int(i % 5 == 0)) for i, v in enumerate(crowd)]
    data += [(2000, data[0][1], data[0][2])] * 20 + [(2001, [2 * x for x in data[0][1]], data[0][2])]
    data += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 20, 1), (3003, [1.0, None, 2.0], 1), (3004, [1.0, float("nan"), 2.0], 1),
             (3005, data[1][1], None), (None, data[1][1], data[1][2]), (3006, [1e-300, 0.0, 0.0], 9), (3007, [-0.0, 1.0, 0.0], 9)]
    found = close_vectors.near_copies(spark, clashing(spark, data, "vec_id long, embedding array<double>, label int"), cosine)
    assert rows(found) == plain_groups(data, cosine)


def test_no_vectors(spark):
    assert close_vectors.near_copies(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_registered_functions_read_their_tables(spark, tmp_path):
    spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts(6, 300))], "doc_id long, text string, lang string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in texts(7, 4)], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1)], "vec_id long, embedding array<float>, label int") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows(queries.collocations(spark, str(tmp_path))) == plain_phrases([("aa", t) for t in texts(6, 300)], 4, 30, 80, 2000)
    assert rows(queries.benchmark_like_draw(spark, str(tmp_path))) == plain_draw(
        list(enumerate(texts(6, 300))), texts(7, 4), 1, 10_000, 10, 20)
    assert rows(queries.vector_groups(spark, str(tmp_path))) == [(1, 1, 1, True), (2, 1, 1, False)]
