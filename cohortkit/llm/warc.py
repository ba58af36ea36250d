"""Write web pages as WARC archives and read such archives back.

Long records are cut into segments that may lie in different files.  Reading
groups the continuations by the record they continue, puts them in order, checks
their number and total length and takes the HTTP chunks apart.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import materialize

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_PER_FILE = 4_000
END = b"\r\n\r\n"

_RECORD = "record_id string, type string, uri string, digest string, refers_to string"


def _records(date: str, segment_bytes: int):
    def header(fields: dict[str, str | None], block: bytes) -> bytes:
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + END + block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page, name, url, payload, keeper in zip(*(c.to_pylist() for c in batch.columns)):
                url = None if url is None else "".join(url.split())
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                common = {"WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
                          "Content-Type": "application/http; msgtype=response"}
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
                if keeper is not None and keeper != page:
                    out.append(header({"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Refers-To": f"<urn:page:{keeper}>",
                                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common}, head))
                    continue
                chunks = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
                block = head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + END
                parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
                for k, part in enumerate(parts, 1):
                    own = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{name}>", **common}
                    if k > 1:
                        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{k}>", "WARC-Date": date,
                               "WARC-Target-URI": url, "WARC-Segment-Origin-ID": f"<urn:page:{name}>"}
                    if len(parts) > 1:
                        own |= {"WARC-Segment-Number": str(k), "WARC-Segment-Total-Length": str(len(block)) if k == len(parts) else None}
                    out.append(header(own, part))
                size += len(block)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
    return run


def write_warc(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit record per page into gzipped archives under the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes the
    one with the largest id is the response and the others refer to it.  Record
    ids are ``urn:page:`` and the page's id.  Rows that share an id, or have none,
    get a record each, with a row number behind the id; those that repeat both the
    id and the payload of a response are responses too.  A null payload is empty, a
    null url leaves out the target; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Only payloads that occur again need a lookup, and only their pages' ids are stored.
    keepers = materialize(pages.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("sha1")
                          .agg(F.max("id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").select("sha1", "keeper"))
    shared = materialize(pages.groupBy("id").count().filter("count > 1 or id is null").select(F.col("id").alias("shared"), F.lit(True).alias("again")))
    name = F.when(F.col("again"), F.concat_ws(":", F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("row"), F.monotonically_increasing_id()))
    written = (pages.join(keepers, "sha1", "left").join(shared, F.col("id").eqNullSafe(F.col("shared")), "left")
               .select("id", F.coalesce(name, F.col("id").cast("string")).alias("name"), "url", "payload", "keeper"))
    (written.mapInArrow(_records(date, segment_bytes), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _unpacked(data: bytes) -> bytes:
    """An archive's bytes; each gzip member is unpacked in turn."""
    if data[:2] != b"\x1f\x8b":
        return data
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"record_id": "warc-record-id", "type": "warc-type", "uri": "warc-target-uri", "digest": "warc-payload-digest",
             "refers_to": "warc-refers-to", "origin": "warc-segment-origin-id"}
    numbers = {"segment": "warc-segment-number", "total": "warc-segment-total-length"}
    for batch in batches:
        for archive in batch.column(0):
            data, at, rows, size = _unpacked(archive.as_py()), 0, [], 0

            def table() -> pa.RecordBatch:
                arrays = [pa.array([r.get(h) for r, _ in rows], pa.string()) for h in names.values()]
                arrays += [pa.array([int(r[h]) if h in r else None for r, _ in rows], pa.int64()) for h in numbers.values()]
                return pa.RecordBatch.from_arrays([*arrays, pa.array([b for _, b in rows], pa.binary())], [*names, *numbers, "block"])

            while (at := data.find(b"WARC/", at)) >= 0:
                stop = data.index(END, at)
                fields = dict(line.split(": ", 1) for line in data[at:stop].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                fields = {k.lower(): v.strip() for k, v in fields.items()}
                at = stop + len(END) + int(fields["content-length"])
                rows.append((fields, data[stop + len(END):at]))
                size += int(fields["content-length"])
                if size > 4 << 20:
                    yield table()
                    rows, size = [], 0
            yield table()


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def payload(kind: str | None, parts: list[bytes] | None) -> bytes | None:
        if parts is None or kind == "revisit":
            return None
        block = b"".join(parts)
        head, _, body = block.partition(END)
        if b"transfer-encoding: chunked" not in head.lower():
            return body
        out, at = [], 0
        while (size := int(body[at:(stop := body.index(b"\r\n", at))].split(b";")[0], 16)):
            out.append(body[stop + 2:stop + 2 + size])
            at = stop + 4 + size
        return b"".join(out)

    for batch in batches:
        for k in range(0, len(batch), 200):
            part = batch.slice(k, 200)
            own = [payload(*x) for x in zip(part.column(1).to_pylist(), part.columns[-1].to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(own, pa.binary())],
                                             [*part.schema.names[:-1], "payload"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``: (record_id, type, uri, digest, refers_to, payload).

    Segments are joined where their numbers run from 1 without a gap and their
    length is the one declared; otherwise the payload is null.  A revisit has no
    payload of its own.  Archives are read one at a time and must fit in a task's
    memory.
    """
    records = (spark.read.format("binaryFile").load(path).select("content")
               .mapInArrow(_parsed, f"{_RECORD}, origin string, segment long, total long, block binary"))
    single = records.filter("segment is null").select("record_id", "type", "uri", "digest", "refers_to", F.array("block").alias("parts"))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    segments = F.transform(F.array_sort(F.collect_list(F.struct("segment", "block"))), lambda s: s["block"])
    joined = (records.filter("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*map(first, ("type", "uri", "digest", "refers_to")), segments.alias("parts"), F.max("total").alias("total"),
                   F.max("segment").alias("last"), F.sum(F.octet_length("block")).alias("length"))
              .withColumn("parts", F.when((F.col("length") == F.col("total")) & (F.col("last") == F.size("parts")), F.col("parts")))
              .select("record_id", "type", "uri", "digest", "refers_to", "parts"))
    return single.unionByName(joined).mapInArrow(_payloads, f"{_RECORD}, payload binary")
