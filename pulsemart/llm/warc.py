"""Web pages written to WARC archives in a fixed order, and read back.

Pages are put in the order of their ids and dealt into shards of about as many bytes each. Every shard is
sorted and written to files that roll over at a compressed size, so that the same pages give the same files
with any number of executors. A file is written under a temporary name that no other attempt uses.
The job's manifest names one attempt for each file; only those are renamed, and only they are read.
"""

from __future__ import annotations

import gzip
import os
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsemart.llm.tables import stored
from pulsemart.session import run_dir

#: Smaller payloads are stored again each time.
LEAST_SHARED_BYTES = 1000
#: Uncompressed payload in a shard, and compressed size at which a file ends.
SHARD_BYTES, FILE_BYTES = 64 << 20, 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE = "shard long, part long, temporary string, name string, records long, sha1 string"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or with refers_to a revisit record, which has the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}"]
    head += [f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}", f"WARC-Block-Digest: sha1:{b32encode(sha1(block).digest()).decode()}"]
    head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"] if revisit else []
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and the block of each record in a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if b32encode(sha1(block).digest()).decode() != headers["warc-block-digest"].removeprefix("sha1:"):
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        yield headers, block


def _write(batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(folder)
    names = [x.split()[0] for x in FILE.split(", ")]
    out, file, size, digest = None, [], 0, sha1()
    referring, refers_to = None, {}  # a page's id, and the pages that have its payloads

    def finished() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*file, digest.hexdigest())], names)

    for batch in batches:
        for r in (row for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist()):
            if r["page_id"] != referring:
                referring, refers_to = r["page_id"], {}
            if not r["is_page"]:
                refers_to[r["digest"]] = r["refers_to"]
                continue
            if out is None or r["shard"] != file[0] or size >= file_bytes:
                part = 0
                if out is not None:
                    part = file[1] + 1 if r["shard"] == file[0] else 0
                    yield finished()
                name = f"pages-{r['shard']:06d}-{part:04d}.warc.gz"
                file, size, digest = [r["shard"], part, f"{name}.{uuid.uuid4().hex}", name, 0], 0, sha1()
                out = store.open_output_stream(f"{root}/{file[2]}", compression=None)
            payload = (r["html"] or "").encode()
            member = gzip.compress(record(r["page_id"], r["url"], payload, refers_to.get(sha1(payload).hexdigest()), date), 6, mtime=0)
            out.write(member)
            digest.update(member)
            size += len(member)
            file[4] += 1
    if out is not None:
        yield finished()


def _commit(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give the files their names. A repeated attempt finds them named already."""
    store, root = FileSystem.from_uri(folder)
    for batch in batches:
        for old, new in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist(), strict=True):
            if store.get_file_info(f"{root}/{old}").is_file:
                store.move(f"{root}/{old}", f"{root}/{new}")
        yield batch


def _borders(known: DataFrame) -> np.ndarray:
    """The place of the first page of each shard, one for every SHARD_BYTES of payload.

    The bytes before a page are summed over all pages in order, so borders depend on nothing else.
    """
    ordered = stored(known.select("place", (F.col("size") + 512).alias("bytes")).repartitionByRange("place").withColumn("part", F.spark_partition_id()), "order")
    parts = ordered.groupBy("part").agg(F.sum("bytes").alias("total"))
    earlier = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))  # a row for each task
    within = F.sum("bytes").over(Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    before = ordered.withColumn("within", F.coalesce(within, F.lit(0))).join(F.broadcast(earlier), "part")
    shards = before.groupBy(F.floor((F.col("earlier") + F.col("within")) / SHARD_BYTES)).agg(F.min("place").alias("place"))
    return np.array(sorted({r.place for r in shards.collect()}) or [""], "S32")


def write_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages to WARC files in a new folder, and return the manifest: a row for each file.

    pages: page_id, url and html; other columns are left aside. folder: a URI that pyarrow can write to
    from every executor. date: of the capture, in all records. A null html is empty. Of pages with equal
    payloads of at least LEAST_SHARED_BYTES, that with the largest page_id has the payload and the others
    refer to it; rows that share this id all have it, as have rows without an id.
    """
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    text = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digest = F.sha1(text.cast("binary")).alias("digest")
    place = F.concat(F.lpad(F.hex(F.coalesce("page_id", F.lit(-(1 << 63))).bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"), F.substring(digest, 1, 16))
    known = stored(pages.select("page_id", digest, F.octet_length(text).alias("size"), place.alias("place")), "digests")
    borders = _borders(known)

    @F.pandas_udf("int")
    def shard(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, places.to_numpy().astype("S32"), side="right") - 1, dtype=np.int32)

    shared = known.where(F.col("size") >= LEAST_SHARED_BYTES)
    latest = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = shared.join(latest, "digest").where("page_id <> refers_to").select(shard("place").alias("shard"), "page_id", "digest", "refers_to", F.lit(False).alias("is_page"))
    rows = pages.select(shard(place).alias("shard"), "page_id", "url", "html", F.lit(True).alias("is_page")).unionByName(refers, allowMissingColumns=True)
    rows = rows.repartitionById(len(borders), "shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")
    manifest = stored(rows.mapInArrow(lambda x: _write(x, folder, date, file_bytes), FILE), "manifest")
    return stored(manifest.mapInArrow(lambda x: _commit(x, folder), FILE), "committed")


def read_pages(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the records of the files that a manifest names.

    Returns page_id, url, html (null for revisits), payload_bytes, payload_digest (SHA-1 in lower-case
    hexadecimal digits), record_type and refers_to. Damaged records fail the read.
    """
    columns = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], [x.split()[0] for x in columns.split(", ")])

        for name in (x for batch in batches for x in batch["name"].to_pylist()):
            rows, size = [], 0
            with store.open_input_file(f"{root}/{name}") as file, gzip.GzipFile(fileobj=file) as stream:
                for headers, block in records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    length = int(http.lower().partition(b"content-length:")[2].split()[0])
                    digest = b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    refers = _page_id(headers["warc-refers-to"]) if revisit else None
                    rows.append((_page_id(headers["warc-record-id"]), headers["warc-target-uri"], None if revisit else payload.decode(), length, digest, headers["warc-type"], refers))
                    size += len(block)
                    if size > 8 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    files = max(manifest.count(), 1)  # stated, so that small manifests aren't read by one task
    return manifest.select("name").repartition(files, "name").mapInArrow(read, columns)


def run_warc_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record says."""
    folder = os.path.join(run_dir(spark, "warc"), "archive")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    found = read_pages(write_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), folder), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
