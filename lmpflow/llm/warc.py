"""Web pages as WARC archives with an index.

Each page is one record, compressed by itself. Writing gives an index with the
file, offset, length, address and digest of every record. Reading starts from
the index: any selection of its rows is sorted by place, and neighbouring byte
ranges are fetched together.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmpflow.llm.staging import shuffle_partitions, stage
from lmpflow.llm.words import utf8
from lmpflow.sources.objects import filesystem

#: Shorter payloads are always stored in full.
REVISIT_BYTES = 100

_GAP_BYTES = 1 << 16
_READ_BYTES = 1 << 23
_TASK_BYTES = 1 << 26
_PAGE = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset long, length long, url string, payload_digest string, id long, record_type string"
_RECORD = "id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC/1.1 record: a response, or a revisit of an equal payload."""
    name = f"{_PAGE}{'' if page is None else page}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": name if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """The page id, address, type, reference, digest and payload of a record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"

    def page(field: str) -> int | None:
        number = fields.get(field, "").strip("<>").removeprefix(_PAGE)
        return int(number) if number else None

    return {
        "id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated attempt writes a file of its own, which alone its index names.
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        store, root = filesystem(folder)
        out, at = None, 0
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("id", "url", "digest", "refers_to"))
            for page, url, digest, refers_to, payload in zip(*columns, utf8(batch.column("html")), strict=True):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page, url, payload, digest, refers_to, date)
                out.write(data)
                rows.append((name, at, len(data), url, digest, page, "response" if refers_to is None else "revisit"))
                at += len(data)
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                names = ("file", "offset", "length", "url", "payload_digest", "id", "record_type")
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if out:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = REVISIT_BYTES, date: str | None = None) -> DataFrame:
    """Write a record for every page to archives in `folder` and return their index.

    Of pages with equal payloads of at least `revisit_bytes`, that with the
    smallest id is stored and the others are revisits of it. `date` is the
    records' date, now if not given.

    Ids are whole numbers. A null payload counts as empty, a page without an
    address gets one made from its id. Pages without an id are stored in full,
    and so are rows that repeat an id and its payload. An empty table gives an
    empty index and no archive. Other columns are not read.
    """
    store, root = filesystem(folder)
    store.create_dir(root, recursive=True)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    full = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    marks = stage(full.where(F.octet_length("html") >= revisit_bytes).select("id", "digest"), "page-digests")
    firsts = stage(marks.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1"), "page-firsts")
    later = marks.join(firsts, "digest").where("id > first").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to"))
    later = stage(later.distinct(), "page-revisits")
    joined = full.join(later, (full["id"] == later["_id"]) & (full["digest"] == later["_digest"]), "left")
    return stage(joined.select("id", "url", "html", "digest", "refers_to").mapInArrow(_write(folder, date), _INDEX), "archive-index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)

        def fetch(name: str, wanted: list[tuple[int, int]]) -> pa.RecordBatch:
            start = wanted[0][0]
            with store.open_input_file(f"{root}/{name}") as source:
                data = source.read_at(sum(wanted[-1]) - start, start)
            rows = [parse_record(data[at - start:at - start + length]) for at, length in wanted]
            return pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)

        name, wanted = None, []
        for batch in batches:
            for file, at, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if wanted and (file != name or at > sum(wanted[-1]) + _GAP_BYTES or at + length - wanted[0][0] > _READ_BYTES):
                    yield fetch(name, wanted)
                    wanted = []
                name = file
                wanted.append((at, length))
        if wanted:
            yield fetch(name, wanted)

    return run


_RECORD_ARROW = pa.schema([
    ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_archives(index: DataFrame, folder: str, id_col: str = "page_id") -> DataFrame:
    """The records that `index`, or any part of it, names.

    Returns `id_col`, `url`, `record_type`, `refers_to`, `payload_digest` (of a
    response, computed from what was read) and `payload`, null for revisits.
    """
    stretch = F.floor(F.col("offset") / _TASK_BYTES)
    near = index.select("file", "offset", "length").repartition(shuffle_partitions(index), "file", stretch).sortWithinPartitions("file", "offset")
    return near.mapInArrow(_read(folder), _RECORD).withColumnRenamed("id", id_col)


def with_payload_sizes(records: DataFrame, id_col: str = "page_id") -> DataFrame:
    """`records` without payloads but with `payload_bytes`; a revisit has those
    of the response it refers to, null if that is not among the records."""
    read = stage(records.select(id_col, "payload_digest", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes")), "records-read")
    referred = read.where("refers_to is not null").select("refers_to").distinct()
    sizes = read.where("record_type = 'response'").select(F.col(id_col).alias("_id"), F.col("payload_digest").alias("_digest"), F.col("own_bytes").alias("_bytes"))
    sizes = stage(sizes.join(referred, F.col("_id") == F.col("refers_to"), "left_semi").distinct(), "response-sizes")
    joined = read.join(sizes, (read["refers_to"] == sizes["_id"]) & (read["payload_digest"] == sizes["_digest"]), "left")
    return joined.select(id_col, F.coalesce("own_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
