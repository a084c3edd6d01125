"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Pages are sorted by id into ranges of like size.  Each range writes its records
as gzip members of their own and begins a new file once the compressed size
reaches ``roll_bytes``.  Spark's writer commits the files under a temporary
name; they are then renamed and listed in a manifest, and readers open only
what the manifest lists.  The same pages give the same files, byte for byte.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.session import new_run_dir

SHARD_BYTES = 32 << 20
ROLL_BYTES = 16 << 20
LEAST_REVISIT = 1000
_SAMPLE = 20_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What Spark's text writer puts after each row: an empty gzip member, which readers skip.
_NOTHING = gzip.compress(b"", mtime=0)


def _uri(page: int) -> str:
    return f"<urn:page:{page}>"


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response holding it."""
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_uri(page)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{b32encode(hashlib.sha1(block).digest()).decode()}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names lower-cased) and block of each record of an uncompressed stream."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def _files(roll_bytes: int, date: str):
    """Rows of one range, in order, to whole files; a page's revisit note comes before the page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size, page, notes = [], 0, None, {}
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["content"])
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                if x["id"] != page:
                    page, notes = x["id"], {}
                if x["refers_to"] is not None:
                    notes[x["digest"]] = x["refers_to"]
                    continue
                payload = (x["html"] or "").encode()
                refers_to = notes.get(hashlib.sha1(payload).hexdigest()) if notes else None
                members.append(gzip.compress(record(page, x["url"], payload, refers_to, date), 5, mtime=0))
                size += len(members[-1])
                if size >= roll_bytes:
                    yield flush()
                    members, size = [], 0
        if members:
            yield flush()

    return run


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into a new ``folder``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id is a response and the others revisit it.  A null html is an
    empty payload; a null url leaves its header out; rows without an id are
    left out.  Rows that repeat the largest id are responses each.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).where("id is not null")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sizes = stored(rows.select("id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "warc-sizes")
    groups = sizes.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    notes = sizes.join(groups, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct()

    total, many = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = 1 + total // shard_bytes
    sample = sizes.where(F.pmod(F.xxhash64("id"), F.lit(1 + many // _SAMPLE)) == 0).select("id", "size").toArrow().sort_by("id")
    sampled = np.cumsum(sample.column("size").to_numpy() + 1)
    cuts = np.searchsorted(sampled, np.arange(1, shards) * (sampled[-1] / shards)) if len(sampled) else []
    bounds = np.unique(sample.column("id").to_numpy()[cuts]) if len(cuts) else np.zeros(0, np.int64)
    shard = F.arrow_udf(lambda ids: pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32)), "int")

    both = rows.select("id", "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    both = both.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard("id"))
    ordered = both.repartitionById(len(bounds) + 1, F.col("shard")).drop("shard").sortWithinPartitions("id", F.col("refers_to").asc_nulls_last(), "url", "html")
    files = ordered.mapInArrow(_files(roll_bytes, date), "content binary").select(F.col("content").cast("string"))
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"
    files.write.options(maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep=_NOTHING.decode("latin-1")).text(temporary)
    _publish(spark, folder, temporary)


def _publish(spark: SparkSession, folder: str, temporary: str) -> None:
    """Give committed files their names and list them in the manifest, written last."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    store = Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    listed = []
    for status in store.listStatus(Path(temporary)):
        part = re.fullmatch(r"part-(\d+)-.*-c(\d+)\.txt", status.getPath().getName())
        if part and status.getLen() > len(_NOTHING):
            name = f"pages-{part[1]}-{part[2]}.warc.gz"
            if not store.rename(status.getPath(), Path(f"{folder}/{name}")):
                raise OSError(f"{folder}/{name} can't be written")
            listed.append((name, status.getLen()))
    store.delete(Path(temporary), True)
    spark.createDataFrame(sorted(listed), "file string, bytes long").coalesce(1).write.json(f"{folder}/manifest")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda uri: int(uri.rpartition(":")[2].rstrip(">")) if uri else None
    for batch in batches:
        for content in batch.column("content"):
            out = []
            for headers, block in read_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                head, _, payload = block.partition(b"\r\n\r\n")
                digest = b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                if headers["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
                length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                out.append((number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"], number(headers.get("warc-refers-to")), length, digest.hex(), payload.decode() if headers["warc-type"] == "response" else None))
            if out:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the files that a folder's manifest lists, responses checked against their digests.

    A revisit has no payload of its own, but the length and digest of the one it refers to.
    """
    schema = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    files = [f"{folder}/{r['file']}" for r in spark.read.schema("file string, bytes long").json(f"{folder}/manifest").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(_parse, schema)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records as the archives hold them."""
    folder = new_run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_warc(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
