"""Writing web pages as WARC archives, and reading them back.

The writer is deterministic: the same pages give the same files, byte for byte. Key
ranges are cut from a sample that hashes of the keys pick, each range is sorted and
written by one task, and files roll over by compressed size. A task writes under a
temporary name and renames the finished file; the manifest, written last, names the
files that make up the archive, so a stopped or repeated task never adds a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from io import BufferedReader

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.staging import staged

REVISIT_BYTES = 1000
FILE_BYTES = 1_000_000_000
RANGE_BYTES = 32_000_000
SAMPLED_KEYS = 20_000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "key_range int, file int, name string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def write_archive(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    The payload is the html in UTF-8; a null counts as empty. Of pages with equal
    payloads of at least ``REVISIT_BYTES``, that with the largest ``page_id`` is stored
    as a response and the others revisit it. Smaller payloads are always stored, and so
    are rows without ``page_id``. Repeated rows are each written. ``folder`` must be
    reachable from all executors; ``date`` is written into every record. Other columns
    are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = staged(
        pages.select(F.col("page_id").cast("long"), F.length(payload).cast("long").alias("size"), F.unhex(F.sha1(payload)).alias("digest")), "page-digests"
    )
    large = keys.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to")
    revisits = large.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    ranges, cuts = _ranges(keys, range_bytes)
    # A page and the note that it revisits another meet in the page's range, the note first.
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("payload"), "refers_to")
    )

    @F.pandas_udf("int")
    def range_of(page_id: pd.Series) -> pd.Series:
        return page_id.map(lambda key: 0 if key != key or key is None else bisect_right(cuts, key)).astype("int32")

    dealt = rows.repartitionById(ranges, range_of("page_id")).sortWithinPartitions("page_id", F.col("refers_to").isNull(), "url", "payload")
    manifest = dealt.mapInArrow(_writer(folder, cuts, date, file_bytes), MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _ranges(keys: DataFrame, range_bytes: int) -> tuple[int, list[int]]:
    """The number of key ranges and the keys that each but the first begins with.

    The sampled keys depend on their hashes alone, so equal pages give equal ranges.
    """
    total = keys.agg(F.sum("size"), F.count("page_id")).first()
    ranges = max(1, -(-(total[0] or 0) // range_bytes))
    every = max(1, total[1] // SAMPLED_KEYS)
    sample = keys.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").where("page_id is not null").distinct()
    picked = sorted(row[0] for row in sample.collect())
    cuts = sorted({picked[len(picked) * i // ranges] for i in range(1, ranges)}) if picked else []
    return len(cuts) + 1, cuts


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode("utf-8") + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n") + pack.flush()


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of one page, with headers and digests made from its payload."""
    head = HTTP_HEAD % len(payload)
    block = head if refers_to is not None else head + payload
    return _record(
        {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": None if url is None else " ".join(url.split()),
            "WARC-Payload-Digest": _digest(payload),
            "WARC-Block-Digest": _digest(block),
            "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
            "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
            "Content-Type": "application/http;msgtype=response",
        },
        block,
    )


def _writer(folder: str, cuts: list[int], date: str, file_bytes: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, number, records, key_range, done = None, 0, 0, 0, []
        revisited: tuple[int | None, dict[bytes, int]] = (None, {})

        def finish() -> None:
            size = out.tell()
            out.close()
            name = f"pages-{key_range:06d}-{number:05d}.warc.gz"
            _rename(store, f"{root}/{temporary}", f"{root}/{name}", size)
            done.append((key_range, number, name, records, size))

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(name) for name in ("page_id", "url", "payload", "refers_to"))):
                page_id, payload, refers_to = page_id.as_py(), payload.as_py(), refers_to.as_py()
                if refers_to is not None:
                    if revisited[0] != page_id:
                        revisited = (page_id, {})
                    revisited[1][payload] = refers_to
                    continue
                if out is None:
                    key_range = 0 if page_id is None else bisect_right(cuts, page_id)
                    temporary, records = f"unfinished-{uuid.uuid4().hex}", 0
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                    out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{key_range}:{number}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                original = revisited[1].get(hashlib.sha1(payload).digest()) if revisited[0] == page_id and page_id is not None else None
                out.write(page_record(page_id, url.as_py(), payload, original, date))
                records += 1
                if out.tell() >= file_bytes:
                    finish()
                    out, number = None, number + 1
        if out is not None:
            finish()
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*done), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                names=["key_range", "file", "name", "records", "bytes"],
            )

    return write


def _rename(store: fs.FileSystem, temporary: str, name: str, size: int) -> None:
    """Give a finished file its name; an equal file that another attempt finished first may stay."""
    try:
        store.move(temporary, name)
    except OSError:
        if store.get_file_info(name).size != size:
            raise
        store.delete_file(temporary)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of an archive that ``write_archive`` finished.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (lower-case hex),
    ``record_type``, ``refers_to`` and ``payload``; a revisit has no payload, but the
    length and digest of the one it stands for. Stored payloads are checked against
    their digests, and a damaged record fails the job.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    count = max(1, files.count())
    # The file names are few; each task reads its own files as streams.
    spread = files.repartition(count, "name")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression="gzip") as stream:
                    yield from _batches(records_of(BufferedReader(stream, 1 << 20)))

    return spread.mapInArrow(read, RECORD)


def records_of(stream: BufferedReader) -> Iterator[tuple]:
    """Page records of one uncompressed WARC stream, as rows of ``read_archive``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"]
        stored = headers["WARC-Type"] == "response"
        if stored and _digest(payload) != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
        yield (
            _page_id(headers["WARC-Record-ID"]),
            headers.get("WARC-Target-URI"),
            int(head.rpartition(b"Content-Length: ")[2]),
            base64.b32decode(digest.removeprefix("sha1:")).hex(),
            headers["WARC-Type"],
            None if stored else _page_id(headers["WARC-Refers-To"]),
            payload if stored else None,
        )


def _page_id(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _batches(records: Iterable[tuple], most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += len(row[-1] or b"") + 200
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
