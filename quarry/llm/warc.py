"""Web archives (WARC) as a Spark data source, and writing pages without storing equal payloads twice.

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Each archive file is one partition.  A record's headers are read first; if a
filter on them rejects the record, or if the option ``payload`` is ``skip``, its
payload is passed over undecoded.  Filters are pushed down when the session sets
``spark.sql.python.filterPushdown.enabled``.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, intact boolean"
)
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
MANIFEST = "committed-"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI, as each task opens it for itself."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "read"))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """payload: ``read`` returns payloads, ``check`` only compares them with their digests, ``skip`` passes over them.

    ``intact`` says whether a payload that was read has its digest.  It is null
    where there is none to compare, or one of an algorithm that is not known.
    """

    def __init__(self, path: str, payload: str):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = _open(self.path)
        found = {i.base_name: i.path for i in system.get_file_info(fs.FileSelector(folder)) if i.is_file}
        names = [n for n in found if n.endswith((".warc", ".warc.gz"))]
        manifests = [n for n in found if n.startswith(MANIFEST)]
        if manifests:  # files of failed or repeated tasks are in none
            names = [n for m in manifests for n in json.loads(system.open_input_stream(found[m]).read())]
        return [InputPartition(found[n]) for n in sorted(names)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema, rows, size = _arrow_schema(), [], 0
        for row in self._records(partition.value) if partition.value else ():
            rows.append(row)
            size += 500 + len(row.get("payload") or b"")
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[dict]:
        system, _ = _open(self.path)
        with (
            system.open_input_file(path) as raw,
            gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw) as file,
        ):
            while line := file.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{path}: no record where one is expected")
                headers = _headers(file)
                length = int(headers["content-length"])
                row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if any(row[column] not in values for column, values in self.wanted):
                    file.seek(length, 1)
                    continue
                row |= self._payload(file, headers, row, length)
                yield row

    def _payload(self, file, headers: dict, row: dict, length: int) -> dict:
        start, http = file.tell(), {}
        if headers.get("content-type", "").startswith("application/http"):
            file.readline()
            http = _headers(file)
        rest = length - (file.tell() - start)
        if row["record_type"] == "revisit":
            file.seek(rest, 1)
            # A revisit keeps the header of the response it leaves out, and so the payload's length.
            return {"payload_bytes": int(http.get("content-length", rest))}
        if self.payload == "skip":
            file.seek(rest, 1)
            return {"payload_bytes": rest}
        payload = file.read(rest)
        found = {"payload_bytes": rest, "intact": _has_digest(payload, row["payload_digest"])}
        return found | {"payload": payload} if self.payload == "read" else found


def _has_digest(payload: bytes, digest: str | None) -> bool | None:
    """Whether a digest, bare or behind the name of its algorithm, is the payload's; None if that can't be told."""
    name, _, value = (digest or "").rpartition(":")
    name = name.replace("-", "").lower() or "sha1"
    if not value or name not in hashlib.algorithms_guaranteed or name.startswith("shake"):
        return None
    own = hashlib.new(name, payload).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def _headers(file) -> dict[str, str]:
    found = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _arrow_schema() -> pa.Schema:
    return pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[f.split()[1]]) for f in SCHEMA.split(", ")])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcWriter(DataSourceArrowWriter):
    """Writes a compressed archive per task; only the files of tasks that count are named in the manifest."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _open(self.path)
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(gzip.compress(_record(row), 4))
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    values = {**row, "payload_digest": f"sha1:{row['payload_digest']}", "record_id": f"<{row['record_id']}>"}
    if row["refers_to"]:
        values["refers_to"] = f"<{row['refers_to']}>"
    lines = ["WARC/1.1", *(f"{h}: {' '.join(values[c].split())}" for c, h in HEADERS.items() if values[c])]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}", "\r\n"]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Makes the ``warc`` format known to the session and lets it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def base32_sha1(payload):
    """The SHA-1 digest as in archives: 32 base-32 characters, eight for each 40 bits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0, fetched: datetime.datetime | None = None) -> None:
    """Adds a record for every page to the archives in ``path``.

    Takes page_id, url and html; other columns are ignored.  Of pages with equal
    payloads of at least ``least_revisit_bytes``, the one with the largest
    page_id is stored, and the others are revisits that refer to it.  A null
    html is an empty payload.  Rows with a null page_id are left out;
    repeated rows are stored as often as they occur.
    """
    date = (fetched or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.where("page_id is not null").select(
        "page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("payload_digest"), F.length(payload).cast("long").alias("payload_bytes")
    )
    equal = (
        records.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "stored")
    )
    joined = records.join(equal, "payload_digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    joined.select(
        _page_uri("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.when(revisit, _page_uri("stored")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


PAGE_URI = "urn:page:"


def _page_uri(column: str):
    return F.concat(F.lit(PAGE_URI), F.col(column).cast("string"))


def page_id(column: str):
    """The page_id in a record's id."""
    return F.substring_index(column, ":", -1).cast("long")
