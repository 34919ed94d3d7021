"""Corpus operators against plain re-statements of what they compute.

All texts are made up for the tests.
"""

import gzip
import hashlib
import os
import pickle
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm import (archives, components, decontaminate, domain_score, language, licenses, mixing, neighbours,
                         queries, simhash, tokens, urls)
from cabflow.session import run_dir

WORDS = ["river", "stone", "garden", "window", "yellow", "quiet", "market", "engine", "paper", "silver", "copper",
         "valley", "bridge", "winter", "summer", "candle", "forest", "island", "mirror", "pocket"]
ODD_TEXTS = [None, "", " \t\n ", "one", "Ünïcode ß İ ﬁ", "a" * 5000, "x y " * 3000, "\u00a0\u3000", "!!! ... ???",
             "<|endoftext|> next", "don't  stop\x1c\x85now", "日本語 テキスト"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(words))


def rows(df):
    return [tuple(r) for r in df.collect()]


def odd_documents(spark):
    """Odd texts, a repeated row, and columns whose names the operators use."""
    data = [(i, t, None if i % 3 else f"s{i % 4}", 1, 2.0, "z") for i, t in enumerate(ODD_TEXTS)]
    data += [data[3], (None, "no key", "s1", 1, 2.0, "z")]
    return spark.createDataFrame(data, "doc_id long, text string, source string, size int, score double, path string")


# Language identification

def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "efghi"}

    def text(lang, seed):
        draw = random.Random(f"{lang}{seed}")
        return " ".join("".join(draw.choice(letters[lang]) for _ in range(draw.randrange(3, 9))) for _ in range(60))

    known = [(i, text(lang, i), lang) for i in range(60) for lang in letters]
    filters = language.train_filters(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    fresh = spark.createDataFrame([(text(lang, 1000 + i), lang) for i in range(30) for lang in letters],
                                  "text string, lang string")
    judged = fresh.select("lang", language.identify(filters, spark, F.col("text")).alias("j")).select("lang", "j.*")
    assert judged.where("lang = lang_pred").count() >= 87
    assert judged.where("score between 0 and 1").count() == 90


def test_more_languages_than_bits_in_a_word():
    grams = {f"l{i:03d}": np.arange(i * 50, i * 50 + 50, dtype=np.int64) * 7_919_777_013 for i in range(70)}
    filters = language.LanguageFilters.build(grams)
    assert len(filters.slices) == 2 and len(filters.false_positive) == 70


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "plain words here", "en"), (2, None, "en"), (3, "12 34", None)],
                                 "doc_id long, text string, lang string")
    filters = language.train_filters(docs)
    judged = odd_documents(spark).select("text", language.identify(filters, spark, F.col("text")).alias("j"))
    for text, (found, score) in rows(judged):
        assert (found == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= score <= 1
    nobody = language.train_filters(docs.limit(0))
    assert nobody.predict(docs.toPandas()["text"])["lang_pred"].tolist() == ["und"] * 3


def test_long_texts_are_read_whole():
    text = ("abcd " * (language.SEGMENT // 4)).strip()
    grams = np.concatenate([language._grams(o, p)[0] for o, p in language._segments([text])])
    assert len(grams) == len(text) - 1 and len(np.unique(grams)) == 5


# SimHash

def plain_fingerprint(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    width = min(width, len(found))
    hashed = [xxhash.xxh64_intdigest(" ".join(found[i:i + width]), 42) for i in range(len(found) - width + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashed) * 2 > len(hashed))


def test_fingerprints_follow_their_definition():
    for text in [*ODD_TEXTS, *(prose(i, 40) for i in range(20))]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("pairwise", [4, 512])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, distance, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:8]:
        for _ in range(25):
            start ^= sum(1 << draw.randrange(64) for _ in range(draw.randrange(1, 4)))
            prints.add(start % (1 << 64))
    prints = sorted(prints)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                old, new = group[i], group[j]
                group = [min(old, new) if g in (old, new) else g for g in group]
    lists = {}
    for masked in range(0, 256):
        if masked.bit_count() == 8 - distance:
            mask = sum(255 << 8 * b for b in range(8) if masked >> b & 1)
            for p in prints:
                lists.setdefault((mask, p & mask), []).append(p)
    root = list(range(len(prints)))
    place = {np.uint64(p).astype(np.int64).item(): i for i, p in enumerate(prints)}
    for entries in lists.values():
        for a, b in simhash.link_entries(np.array(entries, np.uint64).view(np.int64), distance):
            old, new = root[place[a]], root[place[b]]
            root = [min(old, new) if g in (old, new) else g for g in root]
    assert root == group


def test_near_copies_share_a_group_and_others_do_not(spark):
    base = prose(1, 400)
    data = [(9, base), (4, base), (7, base.upper()), (5, prose(2, 400)), (8, None), (3, " "), (8, None)]
    data += [(100 + i, base + f" tail{i}") for i in range(40)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    prints = {k: plain_fingerprint(t, 3) for k, t in data}
    found = rows(simhash.near_duplicates(spark, docs))
    assert len(found) == len(data)
    reach = {k: {k} for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    reach[a] |= reach[b]
    for key, fingerprint, group in found:
        assert fingerprint % (1 << 64) == prints[key] and group == min(reach[key])


def test_odd_documents_and_empty_tables_are_grouped(spark):
    docs = odd_documents(spark)
    assert simhash.near_duplicates(spark, docs).count() == docs.count()
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(200, i) for i in range(201, 260)] + [(300, 300), (None, 4)]
    found = dict(rows(components.connected_components(spark, spark.createDataFrame(edges, "x long, y long"))))
    assert found == {i: 0 for i in range(51)} | {i: 200 for i in range(200, 260)}


# Benchmark decontamination

def test_planted_items_are_found_and_other_texts_left_alone(spark):
    items = [(i, prose(900 + i, 12 + i % 30), prose(5000 + i, 1 + i % 5)) for i in range(300)]
    index = decontaminate.BenchmarkIndex(items)
    texts, planted = [], []
    for i in range(120):
        text = prose(i, 500).split(" ")
        if i % 3 == 0:
            _, question, answer = items[(i * 7) % 300]
            text[i * 3:i * 3] = [question.upper() + ",", answer + "!"]
        planted.append([(i * 7) % 300] if i % 3 == 0 else [])
        texts.append(" ".join(text))
    question_only = prose(7, 50) + " " + items[40][1] + " " + prose(8, 50)
    found = list(index.search([*texts, question_only, None, ""], 0.75, 0.8))
    assert [[m["item_id"] for m in f] for f in found] == [*planted, [], [], []]


def test_search_equals_scoring_every_passage_in_full():
    items = [(i, prose(i % 9, 15), "") for i in range(40)]
    index = decontaminate.BenchmarkIndex(items)
    ids = decontaminate._TermIds(index.terms)
    texts = [np.array([ids[w] for w in f"{prose(50 + i, 70)} {prose(i % 9, 15)} {prose(90 + i, 30)}".split()], np.int32)
             for i in range(12)]
    shard = index.shards[0]
    expected = set()
    for owner, text in enumerate(texts):
        for start in range(0, len(text), shard.span):
            present = np.unique(text[start:start + 2 * shard.span])
            scores = shard.weights[present[present >= 0]].sum(axis=0)
            expected |= {(owner, start, i) for i in np.flatnonzero(scores[:40] >= 0.4999)}
    found = {(o, (p.ctypes.data - texts[o].ctypes.data) // 4, i)
             for o, p, i, _ in index._retrieve(shard, texts, 0.5)}
    assert found == expected


def test_an_index_grows_with_the_words_of_its_items():
    items = [(i, " ".join(f"q{i}x{j}" for j in range(15)), f"a{i} b{i}") for i in range(1200)]
    index = decontaminate.BenchmarkIndex(items)
    assert len(pickle.dumps(index)) < 200 * 17 * len(items)
    found = list(index.search([f"{prose(i, 40)} {items[i][1]} {items[i][2]}" for i in range(0, 1200, 50)], 0.75, 0.8))
    assert [[m["item_id"] for m in f] for f in found] == [[i] for i in range(0, 1200, 50)]


def test_decontamination_of_odd_documents(spark):
    benchmark = spark.createDataFrame([(1, "one", None), (2, None, None), (3, "x y x y x y", "x y")],
                                      "item_id long, question string, answer string")
    for index in decontaminate.build_indexes(benchmark):
        found = odd_documents(spark).select("doc_id", decontaminate.leaks(spark, index, F.col("text")).item_id)
        assert {k: v for k, v in rows(found) if v} == {3: [1], 6: [3]}
    for index in decontaminate.build_indexes(benchmark.limit(0)):
        assert not any(v for _, v in rows(odd_documents(spark).select(
            "doc_id", decontaminate.leaks(spark, index, F.col("text")))))


def test_every_benchmark_text_with_a_word_is_indexed(spark):
    texts = {"How long is it? It is 3.5 km.": "It is 3.5 km.", 'Who said it? He said "yes."': 'He said "yes."',
             "See example.com now.": "See example.com now.", "Who? (John.)": "(John.)", "One. Two! Three? ...": "Three? ...",
             "no sentence end": "no sentence end", "Which one?\nThe second. ": "The second. ", "?! ...": None, "": None, None: None}
    table = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    items = rows(queries.question_items(table))
    for (_, question, answer), (text, expected) in zip(sorted(items), texts.items(), strict=True):
        assert (question or "") + (answer or "") == (text or "") and expected in (None, answer)
    assert sorted(decontaminate.BenchmarkIndex(items).ids) == [i for i, e in enumerate(texts.values()) if e]


# URL rules

RULES = [urls.Rule("allow", "com", "/"), urls.Rule("block", "example.com", "/en/"),
         urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/")]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_urls_are_judged_by_the_longest_rule(spark):
    hosts = ["example.com", "WWW.example.com", "a.b.example.com", "notexample.com", "com", "x.net", "net.org", "", "É.NET"]
    made = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/en", "/en/", "/en/a?b=/es/", "/es/x#y", "?/en/", "#z"]]
    made += [None, "", "example.com/en/", "a://b://c.com/en/", "http://x.net/es/\nnew"]
    made += [f"https://h{i}.example.net/es{i}/{i}" for i in range(2000)]
    pages = spark.createDataFrame([(u, "old", 1) for u in made], "url string, host string, rule int")
    found = urls.judge_urls(pages, RULES)
    assert sorted(map(str, rows(found.select("url", "host", "path", "rule", "verdict")))) == sorted(
        str((u, *plain_verdict(u))) for u in made)
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert urls.judge_urls(pages, []).where("verdict = 'allow' and rule is null").count() == len(made)


def test_a_cascade_is_exact_for_all_keys_of_the_corpus():
    listed, others = {f"in{i}" for i in range(500)}, {f"out{i}" for i in range(20000)}
    cascade = urls.Cascade(listed, 0.1)
    cascade.complete(listed, {k for k in others if k in cascade})
    assert len(cascade.levels) > 2
    assert all(k in cascade for k in listed) and not any(k in cascade for k in others)


# Mixing

def test_targets_stop_at_twice_the_size_and_the_rest_is_shared():
    quotas = {q.source: q for q in mixing.target_words([(None, 1000), ("b", 100), ("a", 5000), ("c", 0)])}
    assert list(quotas) == ["a", "b", "c", None]
    assert quotas["b"].target == 200 and quotas["c"].target == 0
    assert sum(q.target for q in quotas.values()) == pytest.approx(1.5 * 6100)
    assert quotas[None].target == 2000 and quotas["a"].target == pytest.approx(6950)


def test_permutations_visit_every_block_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        for key in (0, 5, -3):
            found = mixing.permute(np.arange(size), np.full(size, size), np.full(size, key))
            assert sorted(found.tolist()) == list(range(size))
    assert mixing.permute(np.arange(1000), np.full(1000, 1000), np.full(1000, 7)).tolist() != list(range(1000))


def test_shards_follow_the_weights_and_end_on_the_quota():
    quotas = [mixing.Quota("a", 0, 0.0, 9000, 6000), mixing.Quota("b", 0, 0.0, 9000, 3000), mixing.Quota("c", 0, 0.0, 0, 0)]
    counts = mixing.shard_counts(quotas, 1, 500)
    assert counts.sum(axis=0).tolist() == [6000, 3000, 0] and (counts.sum(axis=1) == 500).all()
    assert abs(counts[:, 0] - 333).max() < 70 and len(set(counts[:, 0].tolist())) > 3


def test_the_mix_takes_each_source_near_its_target(spark):
    data = [(i, prose(i, 50 + i * 7 % 900), "big" if i % 3 == 0 else f"s{i % 5}" if i % 7 else None) for i in range(300)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    sizes, pieces = mixing.mix_sources(docs, shard_slots=100)
    taken = dict(rows(pieces.groupBy("doc").agg(F.sum("words"))))
    by_source = {}
    for doc, size, source_size, target in rows(sizes):
        assert size == len(data[doc][1].split()) and taken.get(doc, 0) <= 2 * size
        entry = by_source.setdefault(data[doc][2], [source_size, target, 0, 0])
        entry[2] += size
        entry[3] += taken.get(doc, 0)
    for source_size, target, size, words in by_source.values():
        assert source_size == size and abs(words - target) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(7), shard_slots=100)[1]
    assert sorted(rows(again)) == sorted(rows(pieces))
    texts = mixing.mixed_texts(docs, sizes, pieces)
    assert texts.columns == docs.columns
    assert {k: sum(len(t.split()) for d, t, _ in rows(texts) if d == k) for k in taken} == taken
    assert texts.join(docs, ["doc_id", "text"]).count() > 100


def test_odd_documents_are_mixed(spark):
    docs = odd_documents(spark)
    sizes, pieces = mixing.mix_sources(docs)
    found = {r["doc"]: r["size"] for r in sizes.collect()}
    assert found == {i: len(re.findall(mixing.WORD, t or "")) for i, t in enumerate(ODD_TEXTS)} | {None: 2}
    assert mixing.mixed_texts(docs, sizes, pieces).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0))[1].count() == 0


def test_cut_texts_keep_their_white_space():
    assert mixing.cut_words(" a  b\tc d\n e", [(3, 1), (0, 2)]) == "a  b\nd"
    assert mixing.cut_words("a b  c", [(1, 1), (2, 5)]) == "b  c"


# Nearest neighbours

def test_neighbours_are_found_with_exact_distances(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 16)).astype(np.float32)
    vectors[500:900] = vectors[499]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] + [1.0] * 15), (5400, [1.0, 2.0])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = {}
    for query, rank, near, score in sorted(rows(neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")))):
        found.setdefault(query, []).append((score, near))
        assert rank == len(found[query])
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        assert near == sorted(near) and all(s == pytest.approx(distance[k], abs=1e-12) for s, k in near)
        truth = sorted((d, k) for k, d in enumerate(distance.tolist()) if k != query)[:10]
        hits += len({k for _, k in truth} & {k for _, k in near})
    assert hits >= 0.9 * 10 * len(found)


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(i * 100, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(table, table).count() == 12
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


# Archives

def arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    block = f"{version} 0 Example\n{fields[version]}\n\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block
    for url, body in records:
        more = b"200 - - 0 a.arc " if version == 2 else b""
        out += b"\n%s 1.2.3.4 20010203040506 text/html %s%d\n" % (url.encode(), more, len(body)) + body
    return out


def test_archives_are_converted_and_read_back(spark):
    pages = {i: (b"\r\n\r\nhtml " + bytes([i % 5 + 65]) * (1500 if i % 2 else 10)) for i in range(40)}
    pages[40] = b""

    def http(i):
        return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % i + pages[i]

    files = [(f"{v}.arc", arc(v, [(f"http://h/a b {i}", http(i)) for i in pages if i % 2 == v - 1 or i % 5 == 7]))
             for v in (1, 2)] + [("dns.arc", arc(1, [("dns:h", b"1.2.3.4")])), ("none.arc", None)]
    folder = run_dir(spark, "test")
    table = spark.createDataFrame(files, "path string, content binary").repartition(3)
    assert rows(archives.convert_archives(spark, table, folder, "X-Number").agg(F.sum("records"))) == [(42,)]
    found = archives.read_archives(spark, folder).collect()
    ids = {r["record_id"]: r for r in found}
    assert len(ids) == 42 and sorted({r["type"] for r in found}) == ["resource", "response", "revisit"]
    for r in found:
        if r["type"] == "resource":
            continue
        number = int(archives.http_field(bytes(r["head"]), "X-Number"))
        assert r["url"] == f"http://h/a b {number}" and r["digest"] == hashlib.sha1(pages[number]).hexdigest()
        same = [k for k, v in pages.items() if v == pages[number]] if len(pages[number]) >= 1000 else [number]
        assert (r["type"] == "revisit") == (number != max(same))
        if r["type"] == "revisit":
            kept = ids[r["refers_to"]]
            assert int(archives.http_field(bytes(kept["head"]), "X-Number")) == max(same)
        else:
            assert r["payload_bytes"] == len(pages[number])


def test_compressed_and_damaged_archives(spark, tmp_path):
    # Made-up archives, some of them deliberately cut off or overwritten.
    records = [(f"http://h/{i}", b"HTTP/1.1 200 OK\n\n" + random.Random(i).randbytes(2000)) for i in range(4)]
    plain = arc(1, records)
    half = len(plain) // 2
    members = gzip.compress(plain[:half]) + gzip.compress(plain[half:])
    files = {"whole.arc.gz": members, "cut.arc.gz": members[:-40], "cut.arc": plain[:-5], "junk.arc.gz": members + b"junk",
             "other.arc": b"no archive", "none.arc": None}
    table = spark.createDataFrame([(p, c) for p, c in files.items()], "path string, content binary")
    folder = str(tmp_path / "warc")
    archives.convert_archives(spark, table, folder)
    damaged = {r["path"]: r["reason"] for r in spark.read.parquet(f"{folder}/damaged").collect()}
    assert set(damaged) == {"cut.arc.gz", "cut.arc", "junk.arc.gz", "other.arc"} and all(damaged.values())
    urls = Counter(r["url"] for r in archives.read_archives(spark, folder).collect())
    assert urls == {"http://h/0": 4, "http://h/1": 4, "http://h/2": 4, "http://h/3": 2}


def test_broken_archives_are_refused():
    good = arc(1, [("http://h/", b"HTTP/1.1 200 OK\n\nbody")])
    assert len(list(archives.arc_records(good))) == 1 and list(archives.arc_records(b"")) == []
    for bad in (good[:-1], b"no header here\n", good.replace(b"filedesc:", b"http:")):
        with pytest.raises(ValueError):
            list(archives.arc_records(bad))


# Token files

@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_chunks_encode_like_whole_texts(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    assert encoder.by_chunk
    draw = random.Random(1)
    pieces = ["a", "word", "'s", "'", "\"", ",", "...", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "\u2028", "12",
              "é", "日本", "<|endoftext|>", "-", "\u00a0", "\r\n", "\u0301", "😀"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(draw.choice(pieces) for _ in range(30)) for _ in range(2000)]
    whole = Tokenizer.from_file(tokenizer)
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_plain_words_go_straight_to_the_model(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    text = "Quiet rivers über the Straße façade Žižek unquietlyriver ǅ"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_token_files_hold_every_document_in_order(spark, tokenizer):
    docs = odd_documents(spark).union(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 100)).repartition(5)
    folder = run_dir(spark, "test")
    files = tokens.write_tokens(spark, docs, folder, tokenizer, 2)
    whole, start = Tokenizer.from_file(tokenizer), 0
    expected = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    found = sorted(rows(tokens.read_tokens(spark, folder)), key=lambda r: r[1])
    for (has_key, key, text), (stored, at, count, ids) in zip(expected, found, strict=True):
        plain = np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (stored, at, count, bytes(ids)) == (key if has_key else None, start, len(plain), plain.tobytes())
        start += len(plain)
    one = tokens.TokenFile(files.first()["path"])
    assert len(one.ids(len(one.keys) - 1)) == 4 * one.sizes[-1]
    assert rows(tokens.read_tokens(spark, folder).select(F.crc32("ids")).limit(1))[0][0] < 1 << 32
    tokens.write_tokens(spark, docs.limit(0), f"{folder}/none", tokenizer, 2)
    assert tokens.read_tokens(spark, f"{folder}/none").count() == 0


def test_damaged_frames_are_noticed(tmp_path):
    path = str(tmp_path / "a.zst")
    tokens.write_file(path, iter([(1, b"\1\0\0\0" * 9), (2, b"\2\0\0\0")]))
    import zstandard
    with open(path, "rb") as file:
        content = bytearray(file.read())
    assert zstandard.ZstdDecompressor().decompressobj().decompress(bytes(content)) == b"\1\0\0\0" * 9
    at = content.index(xxhash.xxh64(b"\2\0\0\0").intdigest().to_bytes(8, "big")[:3:-1])
    content[at] ^= 1
    with open(path, "wb") as file:
        file.write(content)
    stored = tokens.TokenFile(path)
    assert stored.keys == [1, 2] and stored.ids(0) == b"\1\0\0\0" * 9
    with pytest.raises(ValueError):
        stored.ids(1)


# Licences

def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    notice = {n: lines[0] for n, lines in licenses.NOTICES.items()}
    filler = prose(1, 200).replace(" river", "\nriver")
    data = [(1, "r/LICENSE", filler + "\n" + notice["MIT"] + "\n" + filler), (2, "r/a.txt", filler),
            (3, "r/x/y/b.txt", None), (4, "r/x/LICENSE.md", notice["GPL-3.0"]), (5, "r/x/y/c.txt", notice["Apache-2.0"]),
            (6, "q/a.txt", filler), (7, None, notice["proprietary"]), (8, None, ""), (9, "top.txt", ""),
            (10, "r/x/notes.txt", "the license of the work is under this version"), (2, "r/a.txt", filler)]
    files = spark.createDataFrame([(*d, 1.0) for d in data], "doc_id long, path string, text string, score double")
    found = {r["doc_id"]: (r["licence"], r["licence_path"]) for r in licenses.scan_licences(files).collect()}
    assert found == {1: ("MIT", "r/LICENSE"), 2: ("MIT", "r/LICENSE"), 3: ("GPL-3.0", "r/x/LICENSE.md"),
                     4: ("GPL-3.0", "r/x/LICENSE.md"), 5: ("Apache-2.0", "r/x/y/c.txt"), 6: (None, None),
                     7: ("proprietary", None), 8: (None, None), 9: (None, None), 10: ("GPL-3.0", "r/x/LICENSE.md")}
    assert licenses.scan_licences(files).count() == len(data)
    assert licenses.scan_licences(files.limit(0)).count() == 0


def test_full_texts_headers_and_tags_are_recognised(spark):
    full = {name: texts[-1] for name, texts in licenses.licence_texts().items()}
    header = "# " + licenses.HEADERS["GPL-3.0"][0].replace(" under", "\n# under").replace(" Free", "\n# Free")
    data = [("m/LICENSE", "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + full["MIT"], "MIT"),
            ("b/COPYING", "Copyright 2020 A. Writer. All rights reserved.\n\n" + full["BSD-3-Clause"], "BSD-3-Clause"),
            ("g/LICENSE", full["GPL-2.0"], "GPL-2.0"), ("g/a.py", header + "\n\n" + prose(1, 300), "GPL-3.0"),
            ("g/b.c", "/* SPDX-License-Identifier: MIT */ int x;", "MIT"), ("m/a.txt", prose(2, 300), "MIT"),
            ("c.txt", "Copyright (c) 2020 X. All rights reserved.", "proprietary"),
            ("d.txt", prose(3, 30) + " released under the MIT License. " + prose(4, 30), "MIT"),
            ("m/own/LICENSE", "You may read this on Sundays.", None), ("m/own/a.txt", prose(5, 30), None)]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(data)], "doc_id long, path string, text string")
    found = {r["path"]: r["licence"] for r in licenses.scan_licences(files).collect()}
    assert found == {p: licence for p, _, licence in data}


# Domain scores

def test_texts_like_the_target_score_lower(spark):
    def text(kind, seed):
        draw = random.Random(seed)
        half = WORDS[:12] if kind else WORDS[8:]
        return " ".join(draw.choice(half) for _ in range(80))

    docs = spark.createDataFrame([(i, text(i % 2, i), i % 2 == 1) for i in range(400)], "doc_id long, text string, good boolean")
    models = domain_score.train_models(spark, docs, "text", F.col("good"))
    fresh = spark.createDataFrame([(i, text(i % 2, 9000 + i)) for i in range(100)], "doc_id long, text string")
    found = rows(domain_score.score_texts(fresh, models).select("doc_id", "difference"))
    assert max(d for i, d in found if i % 2) < min(d for i, d in found if not i % 2)


def test_losses_equal_those_of_a_plain_model(spark):
    data = [(i, prose(i % 4, 30), i % 3 == 0) for i in range(12)]
    docs = spark.createDataFrame(data, "doc_id long, text string, good boolean")
    models = domain_score.train_models(spark, docs, "text", F.col("good"))
    known = {w for w in " ".join(t for _, t, _ in data).split()
             if " ".join(t for _, t, _ in data).split().count(w) >= 2} | {None}
    scored = {r["doc_id"]: r for r in domain_score.score_texts(docs, models).collect()}
    for column, kept in (("target_loss", [t for _, t, g in data if g]), ("background_loss", [t for _, t, _ in data])):
        coded = [[w if w in known else None for w in t.split()] for t in kept]
        follow = [pair for t in coded for pair in zip([None, *t], t)]
        words, first = [b for _, b in follow], [a for a, _ in follow]
        every = [p for _, t, _ in data for c in [[w if w in known else None for w in t.split()]] for p in zip([None, *c], c)]
        wanted = [p for _, t, g in data if g for c in [[w if w in known else None for w in t.split()]] for p in zip([None, *c], c)]
        text = [w if w in known else None for w in data[1][1].split()]
        loss = 0.0
        for a, b in zip([None, *text], text):
            stored = every.count((a, b)) >= 2 or wanted.count((a, b)) >= 2
            chance = 0.3 * (words.count(b) + 0.5) / (len(words) + 0.5 * len(known))
            chance += 0.7 * follow.count((a, b)) / max(1, first.count(a)) if stored else 0
            loss -= np.log(chance) / len(text)
        assert scored[1][column] == pytest.approx(loss)


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    def text(i):
        return prose(i, 1000) + (f" rare{i // 2} pair{i // 2}" if i < 40 else "")

    docs = spark.createDataFrame([(i, text(i), i < 20) for i in range(600)], "doc_id long, text string, good boolean")
    models = domain_score.train_models(spark, docs, "text", F.col("good"))
    fresh = spark.createDataFrame([(i, f"rare{i} pair{i}") for i in range(30)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in domain_score.score_texts(fresh, models).collect()}
    # The target has the first ten, the other documents the next ten, and nobody the rest.
    assert max(found[i]["difference"] for i in range(10)) < min(found[i]["difference"] for i in range(10, 20)) - 1
    assert max(found[i]["background_loss"] for i in range(20)) < found[29]["background_loss"] - 1


def test_counting_holds_little_of_a_large_batch():
    draw = np.random.default_rng(1)
    texts = [" ".join(map(str, draw.integers(0, 50_000, 1000))) for _ in range(3000)]
    batch = pd.DataFrame({"text": texts, "target": [i % 3 == 0 for i in range(3000)]})
    tracemalloc.start()
    uses = [0, 0]
    for packed in domain_score._count_task(iter([batch]), 50):
        for before, *counts in zip(packed["before"], packed["background"], packed["target"]):
            single = np.frombuffer(before, np.int64) == domain_score.ANY
            uses = [n + int(np.frombuffer(c, np.uint32)[single].sum()) for n, c in zip(uses, counts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert uses == [3_000_000, 1_000_000]
    assert peak < 250e6


def test_odd_documents_are_scored(spark):
    docs = odd_documents(spark)
    models = domain_score.train_models(spark, docs, "text", F.lit(None).cast("boolean"))
    found = domain_score.score_texts(docs, models)
    assert found.count() == docs.count()
    assert found.where("(words = 0) = (difference is not null)").count() == 0
    empty = domain_score.train_models(spark, docs.limit(0), "text", F.lit(True))
    assert domain_score.score_texts(docs.limit(0), empty).count() == 0


def test_checksums_match(spark):
    assert zlib.crc32(b"12") == rows(spark.range(1).select(F.crc32(F.lit("12"))))[0][0]
