"""Web archives (WARC): write captures, read records, and assemble transactions.

A capture is three records: request, response (or a revisit that names an equal
payload stored before) and metadata. Request and metadata point to the response
through WARC-Concurrent-To. ``assemble`` joins records of any archive by these
identifiers into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsync.llm.common import file_store, small_side, spread_files, stored
from fieldsync.session import scratch_path

FILE_BYTES = 64 * 1024 * 1024  # payload per archive file, before compression
MIN_REVISIT_BYTES = 0
DATE = "2024-01-01T00:00:00Z"  # pages carry no capture time

RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, refers_to_uri string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, uri: str, block: bytes, content_type: str, **more: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {DATE}",
             f"WARC-Target-URI: {uri}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in more.items() if value is not None]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _one_line(text: object) -> str:
    return "" if text is None else "".join(str(text).split())


def capture_records(page_id: int | None, url: str | None, payload: bytes, original: int | None,
                    original_url: str | None, name: str) -> bytes:
    """The records of one capture; a revisit when ``original`` names the page that holds its payload."""
    uri, parts = _one_line(url), urlsplit("")
    try:
        parts = urlsplit(uri)
    except ValueError:  # such an address has no path or host to ask for
        pass
    ids = [f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{kind}').urn}>" for kind in ("response", "request", "metadata")]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    asked = f"GET {parts.path or '/'}{'?' + parts.query if parts.query else ''} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    known = {"page_id": page_id, "original_page_id": original}
    fields = "".join(f"{k}: {v}\r\n" for k, v in known.items() if v is not None).encode()
    digest = f"sha1:{payload_digest(payload)}"
    http = "application/http; msgtype="
    if original is None:
        main = _record("response", ids[0], uri, head + payload, http + "response", WARC_Payload_Digest=digest)
    else:
        main = _record("revisit", ids[0], uri, head, http + "response", WARC_Payload_Digest=digest,
                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       WARC_Refers_To_Target_URI=_one_line(original_url))
    return (_record("request", ids[1], uri, asked.encode(), http + "request", WARC_Concurrent_To=ids[0]) + main
            + _record("metadata", ids[2], uri, fields, "application/warc-fields", WARC_Concurrent_To=ids[0]))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page as a capture; returns the ``path`` of each archive file.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id holds the payload and the others revisit it. A null page is an
    empty payload. Files appear under their final name only when complete, so a
    repeated task replaces its own files.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = stored(named.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("o"), F.count("*").alias("n")).where("n > 1")
        .select("digest", F.col("o.page_id").alias("original"), F.col("o.url").alias("original_url")), "repeated-payloads")
    repeated = small_side(repeated, repeated.count(), 256)
    captures = named.join(repeated, "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original"), "original_url")

    run = uuid.uuid4().hex  # keeps the ids of records apart when archives of several runs are read together

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_store(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        part, number, size, out, paths = task.partitionId(), 0, 0, None, []

        def finish() -> None:
            out.close()
            store.move(f"{paths[-1]}.{task.taskAttemptId()}", paths[-1])

        for batch in batches:
            for page_id, url, content, original, original_url in batch.itertuples(index=False, name=None):
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        finish()
                    paths.append(f"{base}/part-{part:05d}-{len(paths):04d}.warc.gz")
                    out, size = store.open_output_stream(f"{paths[-1]}.{task.taskAttemptId()}", compression=None), 0
                out.write(capture_records(None if pd.isna(page_id) else int(page_id), url, content,
                                          None if pd.isna(original) else int(original), original_url,
                                          f"{run}/{part}/{number}"))
                number, size = number + 1, size + len(content)
        if out is not None:
            finish()
        yield pd.DataFrame({"path": [f"{folder}/{p.rsplit('/', 1)[1]}" for p in paths]}, dtype=object)

    return stored(captures.mapInPandas(write, "path string"), "archive-files")


def archive_records(stream: gzip.GzipFile, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive in the columns of RECORD; the payload is left out unless asked for."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = stream.read(int(head.get("content-length", 0)))
        kind, payload, size, fields = head.get("warc-type"), None, None, None
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = len(payload)
            if kind == "response":
                digest = payload_digest(payload)
            else:  # the payload is stored elsewhere; its length is in the HTTP head
                for row in http.decode("latin-1").split("\r\n"):
                    if row.lower().startswith("content-length:"):
                        size = int(row.split(":", 1)[1])
        elif kind == "metadata":
            fields = dict(row.split(": ", 1) for row in block.decode("utf-8", "replace").split("\r\n") if ": " in row)
        yield (head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-target-uri"),
               head.get("warc-refers-to-target-uri"), digest, size, payload if with_payload else None, fields)


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of all archives whose ``path`` is listed, streamed file by file."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = file_store(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in archive_records(stream, with_payload):
                        rows.append(record)
                        held += len(record[7] or b"") + 500
                        if held > 8_000_000:
                            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return spread_files(files).mapInPandas(read, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the response or revisit that they name, or
    that names them, as concurrent. A capture without them has nulls there; those
    without a capture, and other record types, are left out. Of several requests
    or metadata records of one capture, that with the smallest id counts.
    """
    main = records.where("record_type in ('response', 'revisit')")
    others = records.where("record_type in ('request', 'metadata')").drop("payload")
    links = others.select("record_id", F.col("concurrent_to").alias("capture")).union(
        main.select("concurrent_to", "record_id")).where("record_id is not null and capture is not null").distinct()
    whole = F.struct("record_id", "target_uri", F.map_entries("fields").alias("fields"))
    beside = others.join(links, "record_id").groupBy("capture").agg(
        F.min(F.when(F.col("record_type") == "request", whole)).alias("request"),
        F.min(F.when(F.col("record_type") == "metadata", whole)).alias("metadata"))
    response = F.struct("record_type", "target_uri", "refers_to_uri", "payload_digest", "payload_bytes", "payload")
    return main.select("record_id", response.alias("response")).join(
        beside.withColumnRenamed("capture", "record_id"), "record_id", "left")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read these back, and return a row per capture."""
    files = write_archives(pages, scratch_path(pages.sparkSession, "archives"))
    captures = assemble(stored(read_archives(files, with_payload=False), "archive-records"))

    def known(name: str):
        entries = F.filter("metadata.fields", lambda e: e["key"] == name)
        return F.get(entries, F.lit(0))["value"].cast("long")

    return captures.select(known("page_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           "response.record_type", known("original_page_id").alias("refers_to"),
                           F.col("response.target_uri").alias("url"))
