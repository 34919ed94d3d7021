"""Token-id files whose documents can be read one at a time.

A file is a run of independent zstandard frames, one per document, each
holding the document's token ids as little-endian unsigned 32-bit integers.
It ends with a seek table in zstandard's seekable format: the compressed and
plain size of every frame and the low half of the XXH64 of its plain bytes.
The frames are preceded by nothing and followed by one skippable frame with
the documents' keys, so any zstandard tool can decompress the file, and a
reader that wants one document reads the tables and that document's frame.

Documents lie in ascending key order within and across files.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabflow.llm.storage import new_file, open_file
from cabflow.sources.sinks import materialize

KEYS_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
KEY_ENTRY = np.dtype([("key", "<i8"), ("missing", "u1")])
CACHED, LONGEST = 400_000, 64       # chunks remembered by an encoder, and their longest
MET = 1 << 21                       # slots that tell which chunks an encoder has met before
BATCH_BYTES = 8 << 20               # ids handed to Spark at a time

# White space as the byte-level tokenizer's pattern defines it.
_SPACE = "\t-\r \x85\xa0  -     　"
_LETTER, _MARK = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
_CHUNK = re.compile(f"[{_SPACE}]*[{_LETTER}]+(?![^{_SPACE}{_MARK}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_WORD = re.compile(f" ?[{_LETTER}]+")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes whole texts with a tokenizer of the ``tokenizers`` library.

    A byte-level tokenizer never joins a character to white space after it, nor
    a letter to a punctuation mark.  Its texts are therefore encoded chunk by
    chunk (white space and the word after it, or the rest of a run), and chunks
    met again are remembered.  Others get the whole text.

    A chunk of letters with at most a space before them is not cut any further,
    so it goes straight to the tokenizer's model, in the byte-level alphabet.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        before = self.tokenizer.pre_tokenizer
        self.by_chunk = (type(before).__name__ == "ByteLevel" and not before.add_prefix_space
                         and self.tokenizer.normalizer is None)
        self.model = self.tokenizer.model
        # An added token of letters alone could lie within a word.
        self.by_word = self.by_chunk and not any(
            re.fullmatch(f"[ {_LETTER}]*", token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.alphabet = {ord(c): before.pre_tokenize_str(c)[0][0] for c in map(chr, range(0x250))
                         if c == " " or _WORD.fullmatch(c)} if self.by_word else {}
        self.known: dict[str, bytes] = {}
        self.met = bytearray(MET)

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks and remember them."""
        words = list(filter(_WORD.fullmatch, chunks)) if self.by_word else []
        for word, spelt in zip(words, "\n".join(words).translate(self.alphabet).split("\n")):
            self.known[word] = _packed([token.id for token in self.model.tokenize(spelt)])
        rest = [c for c in chunks if c not in self.known] if words else chunks
        if rest:
            for chunk, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
                self.known[chunk] = _packed(encoded.ids)

    def encode(self, text: str) -> bytes:
        chunks = _CHUNK.findall(text) if self.by_chunk else [text]
        unseen = list(set(chunks).difference(self.known))
        self._learn(unseen)
        ids = b"".join(map(self.known.__getitem__, chunks))
        full = len(self.known) > CACHED
        for chunk in unseen:
            slot = hash(chunk) % MET
            # Most chunks never come again, so one is only kept from its second time on.
            if full or len(chunk) > LONGEST or not self.met[slot]:
                self.met[slot] = 1
                del self.known[chunk]
        return ids


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder; it outlives a task, so its memory pays off."""
    return Encoder(definition)


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents (key and id bytes) to one file; counts of both."""
    compressor = zstandard.ZstdCompressor(level=3)
    keys, entries, ids = [], [], 0
    with new_file(path) as out:
        for key, plain in documents:
            packed = compressor.compress(plain)
            out.write(packed)
            keys.append((key or 0, key is None))
            entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            ids += len(plain) // 4
        for magic, table in ((KEYS_MAGIC, np.array(keys, KEY_ENTRY).tobytes()),
                             (SEEK_MAGIC, np.array(entries, SEEK_ENTRY).tobytes()
                              + struct.pack("<IBI", len(entries), 0x80, FOOTER_MAGIC))):
            out.write(struct.pack("<II", magic, len(table)) + table)
    return len(entries), ids


class TokenFile:
    """Reader of one file: ``keys``, ``sizes`` (ids per document) and ``ids``."""

    def __init__(self, path: str):
        self.file = open_file(path)
        end = self.file.size()
        self.file.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError(f"{path} has no seek table with checksums")
        at = end - 9 - count * SEEK_ENTRY.itemsize
        self.file.seek(at)
        self.table = np.frombuffer(self.file.read(count * SEEK_ENTRY.itemsize), SEEK_ENTRY)
        self.file.seek(at - 8 - count * KEY_ENTRY.itemsize)
        stored = np.frombuffer(self.file.read(count * KEY_ENTRY.itemsize), KEY_ENTRY)
        self.keys = [None if missing else key for key, missing in stored.tolist()]
        self.offsets = np.r_[0, np.cumsum(self.table["packed"], dtype=np.int64)]
        self.sizes = (self.table["plain"] // 4).astype(np.int64)

    def ids(self, position: int) -> bytes:
        """Id bytes of the document at ``position``; only its frame is read."""
        self.file.seek(int(self.offsets[position]))
        entry = self.table[position]
        plain = zstandard.ZstdDecompressor().decompress(self.file.read(int(entry["packed"])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {position} is damaged")
        return plain


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids to files
    under ``folder``; one row per file comes back: ``path``, ``part``,
    ``documents`` and ``ids``.

    Null texts count as empty and null keys come first.  Rows with equal keys
    are ordered by their text and all kept.  The tokenizer's definition is
    read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The worker may hold buffers of earlier jobs that it no longer needs.
        pa.default_memory_pool().release_unused()
        encode = encoder(definition.value).encode
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.zst"
        documents = ((None if pd.isna(k) else int(k), encode(t) + end)
                     for batch in batches for k, t in zip(batch["key"].array, batch["text"]))
        first = next(documents, None)
        if first is not None:
            count, ids = write_file(path, (d for rest in ((first,), documents) for d in rest))
            yield pd.DataFrame({"path": [path], "part": part, "documents": count, "ids": ids})

    files = ordered.mapInPandas(write, "path string, part int, documents long, ids long")
    return materialize(spark, files, f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files under ``folder``: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (their bytes)."""
    files = spark.read.parquet(f"{folder}/files")
    # One row per file, so one task can number them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                stored = TokenFile(path)
                starts = start + np.r_[0, np.cumsum(stored.sizes)]
                rows, held = [], 0
                for i, key in enumerate(stored.keys):
                    ids = stored.ids(i)
                    rows.append((key, starts[i], stored.sizes[i], ids))
                    held += len(ids)
                    if held >= BATCH_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInPandas(read, "key long, start long, n_tokens long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["key", "start", "n_tokens", "ids"])
    return frame.astype({"key": "Int64", "start": "int64", "n_tokens": "int64"})
