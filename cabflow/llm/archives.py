"""Convert legacy ARC archives to WARC.

An ARC file starts with a version block whose last line names the fields of
every record's header line: five in version 1, ten in version 2.  A record is
that line and as many bytes as it declares.  The converter gives each record
what WARC asks for and ARC lacks: an identifier derived from the record, an
ISO timestamp, a record type and digests.  Of records with equal payloads one
becomes the response and the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.storage import new_file, open_file
from cabflow.sources.sinks import materialize, write_table

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
PIECE = 1 << 14             # compressed bytes unpacked at a time

RECORD = ("record_id string, url string, ip string, date string, media_type string, rank long, digest string, "
          "payload_bytes long, head binary, payload binary")


def arc_records(content: bytes) -> Iterator[dict]:
    """Records of one ARC file after its version block: the header line's
    fields by lower-case name, ``offset`` and ``block``.

    URLs may hold spaces, as the other fields are counted from the line's end.
    Raises ``ValueError`` if the file has no version block or a record is cut off.
    """
    fields, position = None, 0
    while position < len(content):
        if content[position:position + 1] in b"\r\n":
            position += 1
            continue
        end = content.find(b"\n", position)
        line = content[position:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        names = fields or ["url", "ip-address", "archive-date", "content-type", "archive-length"]
        values = line.rsplit(" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"no record header at byte {position}")
        block = content[end + 1:end + 1 + int(values[-1])]
        if len(block) < int(values[-1]):
            raise ValueError(f"the record at byte {position} is cut off")
        if fields is None:
            lines = block.decode("utf-8", "replace").splitlines()
            if not line.startswith("filedesc:") or len(lines) < 2 or lines[0].split()[0] not in ("1", "2"):
                raise ValueError("the file has no ARC version block")
            fields = lines[1].lower().split()
        else:
            yield dict(zip(fields, values)) | {"offset": position, "block": block}
        position = end + 1 + len(block)


def unpacked(content: bytes) -> tuple[bytes, str | None]:
    """A file's plain bytes, up to where its gzip members are damaged, and the
    damage.  Files that aren't compressed come back as they are."""
    if not content.startswith(b"\x1f\x8b"):
        return content, None
    parts, position, member = [], 0, None
    try:
        while position < len(content):
            member = member or zlib.decompressobj(31)
            piece = content[position:position + PIECE]
            parts.append(member.decompress(piece))
            position += len(piece) - len(member.unused_data)
            member = None if member.eof else member
    except zlib.error as found:
        return b"".join(parts), str(found)
    return b"".join(parts), "the compressed data is cut off" if member else None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload of a record's block; a
    block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def http_field(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return found[1].decode("utf-8", "replace") if found else None


def parse_arc(archives: DataFrame, rank_field: str | None, payloads: bool = True) -> DataFrame:
    """One row per record of ARC files given as ``path`` and ``content``,
    which may be compressed with gzip, as a whole or record by record.

    A damaged file gives the records before the damage and then a row without
    ``record_id``, whose ``url`` is the file's path and ``head`` the reason.
    """
    def readable(content: bytes | None) -> Iterator[dict | str]:
        content, damage = unpacked(content or b"")
        try:
            yield from arc_records(content)
        except ValueError as found:
            damage = damage or str(found)
        if damage:
            yield damage

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for record in readable(content):
                    if isinstance(record, str):
                        rows.append((None, path, None, None, None, None, None, None, record.encode(), None))
                        continue
                    head, payload = split_http(record["block"])
                    date = re.sub(r"\D", "", record["archive-date"])[:14].ljust(14, "0")
                    rank = http_field(head, rank_field) if rank_field else None
                    name = f"{path}#{record['offset']}"
                    rows.append((f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", record["url"],
                                 record["ip-address"], date, record["content-type"], int(rank if rank and rank.isdigit() else date),
                                 hashlib.sha1(payload).hexdigest(), len(payload),
                                 head if payloads else None, payload if payloads else None))
                    held += len(record["block"])
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns).astype(whole)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype(whole)

    whole = {"rank": "Int64", "payload_bytes": "Int64"}
    columns = [field.split()[0] for field in RECORD.split(", ")]
    return archives.select("path", "content").mapInPandas(parse, RECORD)


def _sha1(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def _iso(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def warc_record(row) -> bytes:
    """One record as a gzip member, from a row of ``parse_arc`` with the
    columns ``to_id``, ``to_url`` and ``to_date`` of the record it revisits."""
    revisit = row.to_id is not None
    block = row.head if revisit else row.head + row.payload
    head = [("WARC-Type", "revisit" if revisit else "response" if row.head else "resource"),
            ("WARC-Record-ID", f"<{row.record_id}>"), ("WARC-Date", _iso(row.date)), ("WARC-Target-URI", row.url),
            ("WARC-IP-Address", row.ip), ("WARC-Payload-Digest", _sha1(row.digest)),
            ("WARC-Block-Digest", _sha1(hashlib.sha1(block).hexdigest())),
            ("Content-Type", "application/http; msgtype=response" if row.head else row.media_type)]
    if revisit:
        head += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<{row.to_id}>"),
                 ("WARC-Refers-To-Target-URI", row.to_url), ("WARC-Refers-To-Date", _iso(row.to_date))]
    head.append(("Content-Length", str(len(block))))
    lines = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(lines.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def convert_archives(spark: SparkSession, archives: DataFrame, folder: str, rank_field: str | None = None,
                     least_bytes: int = 1000) -> DataFrame:
    """Write the records of ARC files (``path``, ``content``) as WARC files
    under ``folder``; one row per file comes back: ``path`` and ``records``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the largest number in the HTTP field ``rank_field`` (or else the latest)
    is kept as the response and the others refer to it.  Shorter and empty
    payloads are always kept.  Only identifiers and digests are compared; each
    payload is moved once.  No record gives no file.

    Damaged files don't end the conversion: their records up to the damage are
    converted, and the table ``damaged`` in ``folder`` has their ``path`` and the ``reason``.
    """
    keys = parse_arc(archives, rank_field, payloads=False).where(
        (F.col("payload_bytes") >= least_bytes) | F.col("record_id").isNull())
    keys = materialize(spark, keys.drop("payload"), f"{folder}/keys")
    damaged = keys.where("record_id IS NULL").select(F.col("url").alias("path"), F.decode("head", "UTF-8").alias("reason"))
    write_table(damaged, f"{folder}/damaged")
    keys = keys.where("record_id IS NOT NULL").drop("head")
    chosen = keys.groupBy("digest").agg(F.max(F.struct("rank", "record_id", "url", "date")).alias("to"),
                                        F.count("*").alias("copies")).where("copies > 1")
    revisits = (keys.select("record_id", "digest").join(chosen, "digest").where("record_id <> to.record_id")
                .select("record_id", F.col("to.record_id").alias("to_id"), F.col("to.url").alias("to_url"),
                        F.col("to.date").alias("to_date")))
    records = parse_arc(archives, rank_field).where("record_id IS NOT NULL").join(revisits, "record_id", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        first = next(rows, None)
        if first is None:
            return
        path, count = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 1
        with new_file(path) as out:
            out.write(warc_record(first))
            for row in rows:
                out.write(warc_record(row))
                count += 1
        yield pd.DataFrame({"path": [path], "records": count})

    return materialize(spark, records.mapInPandas(write, "path string, records long"), f"{folder}/files")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files under ``folder``: ``record_id``, ``type``,
    ``refers_to`` (a record id), ``url``, ``head``, ``payload_bytes`` and
    ``digest`` (hex SHA-1).  The last two are those of the stored payload, and
    for a revisit null and the digest that it declares."""
    columns = ["record_id", "type", "refers_to", "url", "head", "payload_bytes", "digest"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with open_file(path) as file, gzip.GzipFile(fileobj=file) as stream:
                for fields, block in warc_records(stream):
                    head, payload = split_http(block)
                    declared = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"],
                                 fields["warc-refers-to"].strip("<>") if revisit else None, fields["warc-target-uri"],
                                 head, None if revisit else len(payload),
                                 declared if revisit else hashlib.sha1(payload).hexdigest()))
                    if len(rows) == 4096:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    files = spark.read.parquet(f"{folder}/files").select("path")
    return files.repartition(max(1, files.count())).mapInPandas(
        read, "record_id string, type string, refers_to string, url string, head binary, payload_bytes long, digest string")
