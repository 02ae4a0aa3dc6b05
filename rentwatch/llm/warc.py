"""WARC archives with an index: written once, read back by sorted byte ranges.

Every task writes its records into an archive of its own, each record a gzip member, and returns an
index row per record: archive, offset, length, URL and payload digest. Readers choose records from
the index alone. Chosen records of one archive are sorted by offset, neighbours are fetched with
one read, and each slice is unpacked and parsed.

The index is stored through Spark's own writer, so it names only archives of tasks that counted. An
archive left behind by a lost executor or a repeated task is named by no index row.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.sources.stores import open_store

# Payloads from this size on are stored once; equal ones refer to the stored record.
MIN_REVISIT_BYTES = 1000
# Records closer together than this are fetched with one read, up to so many bytes at a time.
GAP_BYTES = 64 * 1024
READ_BYTES = 8 * 1024 * 1024

INDEX_SCHEMA = "archive string, offset bigint, length bigint, url string, payload_digest string"
RECORD_SCHEMA = (
    "url string, record_type string, record_key string, refers_to string, payload_bytes bigint,"
    " payload_digest string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _one_line(value: str) -> str:
    """A header value without line breaks, which would end the header."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _original(value: str) -> str:
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def _record(row: dict, date: str) -> bytes:
    payload = b"" if row["record_type"] == "revisit" else row["payload"]
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "X-Payload-Length": str(row["payload_bytes"]),
        "X-Record-Key": row["record_key"],
        "X-Refers-To-Key": row["refers_to"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    lines = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError("no WARC record at the indexed place")
    headers = {k: _original(v) for k, _, v in (line.partition(": ") for line in lines)}
    return {
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "record_key": headers.get("X-Record-Key"),
        "refers_to": headers.get("X-Refers-To-Key"),
        "payload_bytes": int(headers["X-Payload-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": rest[: int(headers["Content-Length"])],
    }


def plan_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """A record for every row of ``pages``: response, or revisit of an equal payload's response.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the row with the largest identifier
    is the response; smaller payloads are always responses. A null page counts as empty. Rows that
    repeat identifier and payload are all responses.
    Groups are found on digests alone; one large group of copies is spread by skew handling.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
    )
    shared = (
        rows.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    revisit = ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    revisit = F.col("stored_id").isNotNull() & revisit & (F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    return rows.join(shared, "payload_digest", "left").select(
        "url",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("page_id").cast("string").alias("record_key"),
        F.when(revisit, F.col("stored_id").cast("string")).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (:func:`plan_records`) as archives under ``folder`` and return the index.

    ``folder`` must be a new folder on storage that every executor reaches. The index is stored in
    its subfolder ``index``, the archives in ``archives``.
    """
    archives = f"{folder.rstrip('/')}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(archives)
        store.create_dir(root, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    packed = gzip.compress(_record(row, date), 3)
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(packed)
                    index.append((name, at, len(packed), row["url"], row["payload_digest"]))
                    at += len(packed)
                if index:
                    names = ["archive", "offset", "length", "url", "payload_digest"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index, strict=True)], names=names)
        finally:
            if out:
                out.close()

    index = f"{folder.rstrip('/')}/index"
    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return records.sparkSession.read.schema(INDEX_SCHEMA).parquet(index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name, read back from the archives under ``folder``."""
    archives = f"{folder.rstrip('/')}/archives"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(archives)
        schema = pa.schema(
            [("url", pa.string()), ("record_type", pa.string()), ("record_key", pa.string())]
            + [("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
            + [("payload", pa.binary())]
        )
        for run in _runs(batches):
            start, end = run[0][1], max(at + size for _, at, size in run)
            with store.open_input_file(f"{root}/{run[0][0]}") as file:
                file.seek(start)
                data = file.read(end - start)
            parsed = [_parse(gzip.decompress(data[at - start : at - start + size])) for _, at, size in run]
            yield pa.RecordBatch.from_pylist(parsed, schema=schema)

    # Ranges of archive and offset, not whole archives, go to a task: one large archive is shared out.
    places = index.select("archive", "offset", "length").repartitionByRange("archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD_SCHEMA)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
    """Places in sorted order, joined where they are close together in one archive."""
    run: list[tuple[str, int, int]] = []
    for batch in batches:
        for place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if run:
                name, at, size = run[-1]
                near = place[0] == name and place[1] - (at + size) <= GAP_BYTES
                if not near or place[1] + place[2] - run[0][1] > READ_BYTES:
                    yield run
                    run = []
            run.append(place)
    if run:
        yield run
