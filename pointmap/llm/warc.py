"""Web archives with an index of every record's place.

Writing gives one archive of gzip members per task, in the session's shared folder, and an index row per record:
file, offset, length, url and payload digest. Readers choose records in the index first; what they chose is sorted by
place, and ranges that lie close together are fetched in one read.

Records with equal payloads of ``min_revisit`` bytes or more are stored once: the row with the smallest id is the
response, the others are revisit records that refer to it. A null payload is an empty one; a null url is left out and
reads back as null. Repeated rows make repeated records, and rows that repeat the smallest id are all responses. An empty
table gives an empty index. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmap.session import checkpoint_dir, materialize

INDEX = "id string, url string, digest string, record_type string, file string, offset long, length long"
RECORD = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
LINE, GAP = "\r\n", "\r\n\r\n"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP header and leaves out its payload."""
    kind = "response" if row["refers_to"] is None else "revisit"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: {len(payload)}{GAP}".encode()
    body = http + (payload if kind == "response" else b"")
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:record:{quote(row['id'])}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha256:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
    if row["url"] is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    if kind == "revisit":
        head |= {"WARC-Refers-To": f"<urn:record:{quote(row['refers_to'])}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}{LINE}" for k, v in head.items())
    return f"WARC/1.1{LINE}{lines}Content-Length: {len(body)}{GAP}".encode() + body + GAP.encode()


def _parse(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload length and payload of a record."""
    head, _, rest = record.partition(GAP.encode())
    fields = dict(x.split(": ", 1) for x in head.decode().split(LINE)[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(GAP.encode())
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def write_archives(pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_revisit: int = 100) -> DataFrame:
    """Write a record for every row of ``pages`` and return the stored index."""
    folder = f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    # Only payloads that occur under several ids need a partner, so this table is short unless most rows are copies.
    first = (rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first"))
    rows = rows.join(materialize(first), "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(F.col("first") < F.col("id"), F.col("first").cast("string")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated task writes a file of its own
        out, at = None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(_record(row, date)) + packer.flush()
                out.write(member)
                index.append({"id": row["id"], "url": row["url"], "digest": row["digest"], "file": name, "offset": at,
                              "length": len(member), "record_type": "revisit" if row["refers_to"] is not None else "response"})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, pa.schema(
                [(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in INDEX.split(", ")]))
        if out:
            out.close()

    index = rows.mapInArrow(write, INDEX)
    return materialize(index.withColumn("file", F.concat(F.lit(folder + "/"), "file")))


def _ranges(rows: Iterator[dict], gap: int, most: int) -> Iterator[list[dict]]:
    """Neighbouring records that one read fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > gap
                    or row["offset"] + row["length"] - run[0]["offset"] > most):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, with_payload: bool = True, gap: int = 1 << 16, most: int = 8 << 20, task_bytes: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` lists; ranges at most ``gap`` bytes apart share a read of up to ``most`` bytes.

    A task reads about ``task_bytes`` of the archives, however short the index is. A response's digest is computed from the payload read, a revisit's is the one of the record that it refers to.
    """
    schema = RECORD + (", payload binary" if with_payload else "")
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for run in _ranges(rows, gap, most):
            store, path = _open(run[0]["file"])
            with store.open_input_file(path) as file:
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - run[0]["offset"], run[0]["offset"])
            out = []
            for row in run:
                at = row["offset"] - run[0]["offset"]
                fields, size, payload = _parse(zlib.decompress(data[at:at + row["length"]], 31))
                kind, url, refers = fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
                digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"][7:]
                out.append({"id": unquote(fields["WARC-Record-ID"][12:-1]), "url": url and unquote(url), "record_type": kind,
                            "refers_to": refers and unquote(refers[12:-1]), "payload_bytes": size, "payload_digest": digest,
                            "payload": payload})
            yield pa.RecordBatch.from_pylist(out, pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")]))

    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // task_bytes)
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, schema)
