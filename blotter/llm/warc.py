"""WARC archives as a Spark data source.

``df.write.format("warc").save(folder)`` writes one archive per task and then
a list of the finished ones, so files of failed attempts are never read.
``spark.read.format("warc").load(folder)`` plans one partition per archive.
Filters on ``record_type`` and other header columns are applied to the parsed
headers, and the payload of a record that they reject is skipped unread.  With
the option ``payload`` set to ``false`` no payload is read at all.

Payloads are stored as HTTP responses with gzip content encoding; the archive
itself is not compressed, which is what lets a reader jump over a payload.
Folders can be in any store that Arrow's file systems open."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_length long, "
          "refers_to string, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
           "refers_to": "WARC-Refers-To"}
FINISHED = "_archives"
ROWS_PER_BATCH = 500


def digest(payload: bytes | None) -> str:
    """The base32 SHA-1 of a payload; a null payload is an empty one."""
    return base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


def digest_column(payload: Column) -> Column:
    @F.pandas_udf("string")
    def of(payloads: pd.Series) -> pd.Series:
        return payloads.map(digest, na_action=None)

    return of(payload)


def record_bytes(row: dict, written: str) -> bytes:
    """One archive record.  Line breaks in header values become spaces."""
    body = gzip.compress(row["payload"] or b"", 1, mtime=0) if row["record_type"] == "response" else b""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
    block = (http + (f"Content-Length: {len(body)}\r\n" if body else "") + "\r\n").encode() + body
    lines = ["WARC/1.1", f"WARC-Date: {written}", "Content-Type: application/http;msgtype=response"]
    for column, header in HEADERS.items():
        value = row[column]
        if value is not None:
            text = " ".join(str(value).splitlines()) if isinstance(value, str) else str(value)
            if column in ("record_id", "refers_to"):
                text = f"<{text}>"
            lines.append(f"{header}: {'sha1:' if column == 'payload_digest' else ''}{text}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_block(file) -> dict[str, str]:
    """The named fields up to the next empty line; empty at the end."""
    fields, first = {}, file.readline()
    while first in (b"\r\n", b"\n"):
        first = file.readline()
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(file, wanted=lambda row: True, payload: bool = True) -> Iterator[dict]:
    """The records of an open archive whose headers are ``wanted``."""
    while fields := _header_block(file):
        end = file.tell() + int(fields["content-length"])
        row = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        row["record_id"], row["refers_to"] = (v and v.strip("<>") for v in (row["record_id"], row["refers_to"]))
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        row["payload_length"] = row["payload_length"] and int(row["payload_length"])
        row["payload"] = None
        if wanted(row):
            if payload and row["record_type"] == "response":
                http = _header_block(file)
                body = file.read(end - file.tell())
                row["payload"] = gzip.decompress(body) if http.get("content-encoding") == "gzip" else body
            yield row
        file.seek(end)


class Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


def finished_writes(uri: str) -> dict[str, dict]:
    """What each finished write into a folder left there, by the name of its list."""
    store, folder = fs.FileSystem.from_uri(uri)
    found = {}
    for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if info.base_name.startswith(FINISHED):
            with store.open_input_stream(info.path) as file:
                found[info.base_name] = json.loads(file.read())
    return found


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.equal: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.equal[f.attribute[0]] = self.equal.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        lists = finished_writes(self.folder)
        if not lists:
            raise FileNotFoundError(f"{self.folder} holds no finished archives")
        replaced = {name for written in lists.values() for name in written["replaces"]}
        return [Archive(f"{self.folder}/{archive}") for name, written in sorted(lists.items()) if name not in replaced
                for archive in written["archives"]]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(partition.path)
        schema, rows = _arrow_schema(), []
        with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as file:
            for row in read_records(file, lambda r: all(r[c] in v for c, v in self.equal.items()), self.payload):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SCHEMA.split(", "))])


class Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    """Each write adds archives and a list of them.  One that overwrites names the
    lists that no longer count; no file is removed."""

    def __init__(self, options: dict, overwrite: bool):
        self.folder, self.overwrite = options["path"], overwrite

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        name, now = f"{uuid.uuid4().hex}.warc", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as file:
            for batch in batches:
                for row in batch.to_pylist():
                    file.write(record_bytes(row, now))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        written = {"archives": sorted(m.name for m in messages if m),
                   "replaces": sorted(finished_writes(self.folder)) if self.overwrite else []}
        with store.open_output_stream(f"{folder}/{FINISHED}-{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps(written).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options, overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known and let filters reach its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    payload_col: str = "html") -> DataFrame:
    """The archive records of ``pages``, one per row, ready to be written.

    Of rows with equal payloads, that with the smallest id is a ``response``
    and the others are ``revisit`` records that refer to it and carry no
    payload.  A null payload is an empty one.  A row with a null id is always
    a response, and so is every row that repeats a response's id and payload.
    Record ids are the row ids as text."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        digest_column(payload).alias("payload_digest"))
    # Only ids and digests are grouped; payloads move once, dealt by id and digest.
    keys = rows.where("id is not null").select("id", "payload_digest").checkpoint(eager=True)
    first = keys.groupBy("payload_digest").agg(F.min("id").alias("first"))
    roles = keys.join(first, "payload_digest").distinct()
    again = F.col("first") < F.col("id")
    return rows.join(roles, ["id", "payload_digest"], "left").select(
        F.col("id").cast("string").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", "payload_digest", F.length("payload").cast("long").alias("payload_length"),
        F.when(again, F.col("first").cast("string")).alias("refers_to"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"))
