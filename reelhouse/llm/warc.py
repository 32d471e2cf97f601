"""WARC archives compressed with Zstandard: one frame per record, with a shared dictionary.

An archive file begins with a skippable frame that holds the dictionary all its
records need; every record is a frame of its own, so a reader can start at any
record and a damaged one spoils no other.  Records whose payload another record
already has are written as short revisits that name it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 32_768
DICTIONARY_SAMPLE = 400
ARCHIVE_BYTES = 32 << 20
LEAST_REVISIT = 100
LEVEL = 3
HEADER_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(record_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the response ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + HEADER_END
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if uri is not None:
        headers["WARC-Target-URI"] = " ".join(uri.split())  # a header is one line
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers["Content-Length"] = str(len(block))
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())])
    return head.encode() + HEADER_END + block + HEADER_END


def parse(data: bytes) -> dict:
    """A record's fields; raises ValueError if its version, lengths or digest are wrong."""
    head, found, rest = data.partition(HEADER_END)
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    if not found or not version.startswith("WARC/") or len(rest) != size + len(HEADER_END) or not rest.endswith(HEADER_END):
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
    http, _, payload = rest[:size].partition(HEADER_END)
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = headers["WARC-Type"] == "response"
    if whole and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    number = {name: headers.get(name, "<urn:page:>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To")}
    return {
        "record_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
        "target_uri": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": int(number["WARC-Refers-To"]) if number["WARC-Refers-To"] else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if whole else None,
    }


def read_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive file, in order."""
    view, at, dictionary = memoryview(data), 0, None
    if int.from_bytes(view[:4], "little") == SKIPPABLE:
        at = 8 + int.from_bytes(view[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(view[8:at].tobytes())
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(view):
        frame = reader.decompressobj()
        body = frame.decompress(view[at:])
        if not frame.eof:
            raise ValueError(f"archive ends inside the record at byte {at}")
        at = len(view) - len(frame.unused_data)
        yield parse(body)


def _dictionary(pages: DataFrame, key: str, html: str) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if there are too few."""
    chosen = pages.select(key).orderBy(F.xxhash64(key), key).limit(DICTIONARY_SAMPLE)
    texts = pages.join(F.broadcast(chosen), key, "left_semi").select(F.substring(html, 1, 1 << 14).alias("start")).limit(DICTIONARY_SAMPLE)
    samples = [row.start.encode() for row in texts.collect() if row.start]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 20 else b""
    except zstandard.ZstdError:  # samples too short or too alike for a dictionary
        return b""


def write(pages: DataFrame, key: str, uri: str, html: str, date: str, folder: str | None = None) -> str:
    """Write a record for every page to archive files in a new folder and return the folder.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
    with the smallest key is a response and the others revisit it; rows that
    repeat its key are responses too.  A null html has an empty payload.  The
    folder lies under the session's shared checkpoint folder unless ``folder``
    names one.  A task writes each file under a name of its own attempt, and
    only files that finished tasks report are listed for readers, so retried
    and repeated tasks leave no trace in the result.
    """
    spark = pages.sparkSession
    folder = folder or session.new_work_dir(spark, "warc")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(uri).alias("uri"), F.coalesce(html, F.lit("")).alias("html"))
    dictionary = _dictionary(rows, "id", "html")
    digests = rows.select("id", F.sha2("html", 256).alias("digest")).where(F.octet_length("html") >= LEAST_REVISIT)
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A payload may be shared by any number of pages: its pages are spread over several tasks.
    spread = F.explode(F.sequence(F.lit(0), F.lit(15)))
    revisits = (
        digests.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(16)).cast("int"))
        .join(firsts.withColumn("part", spread), ["digest", "part"])
        .where("id > first")
        .groupBy("id", "digest")
        .agg(F.min("first").alias("first"))
    )
    rows = rows.withColumn("digest", F.sha2("html", 256)).join(revisits, ["id", "digest"], "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        lead = SKIPPABLE.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        name, size, held = "", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "html", "digest", "first"))):
                number, target, body, digest, first = (cell.as_py() for cell in row)
                frame = writer.compress(record(number, target, body.encode(), digest, first, date))
                if held is None:
                    name = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst"
                    held, size = store.open_output_stream(f"{path}/{name}", compression=None), 0
                    held.write(lead if dictionary else b"")
                held.write(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    held.close()
                    held = None
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if held is not None:
            held.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    rows.select("id", "uri", "html", "digest", "first").mapInArrow(archive, "name string").write.parquet(f"{folder}/_files")
    return folder


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that ``write`` put into ``folder``, checked while it is read."""
    names = spark.read.parquet(f"{folder}/_files")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    files = files.withColumn("name", F.element_at(F.split("path", "/"), -1)).join(names, "name", "left_semi")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("record_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for found in read_archive(content.as_py()):
                    held.append(found)
                    size += found["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("content").mapInArrow(records, RECORD)
