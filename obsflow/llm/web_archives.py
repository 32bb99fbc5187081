"""Legacy ARC archives converted to WARC.

An ARC file begins with a version block that says how its record header lines
are laid out: five fields in version 1, ten in version 2.  The last field is
the declared length of the record.  ARC has no record ids, types or digests,
so these are synthesised: ids from the file's place below the folder and the
offset (a repeated run gives the same ones), ISO timestamps, SHA-1 digests, and
the type from the content.  Of captures with equal payloads, the earliest is a
response and the others are revisits that refer to it.

Nothing is left out: what no header line introduces becomes a metadata record,
and damaged records keep what is there, each with its ``problem``.  Folders
without archives give no records.

Archives are read and written by Spark, so they may lie in any store it knows.
Written files hold one gzip member per record and one for the blank lines
after it, and end in ``.txt`` like all of Spark's text output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.tables import sliced
from obsflow.session import written

#: Header lines by version.  URLs and content types may hold spaces.
_START = rb"(?P<uri>.*?) (?P<ip>[0-9a-fA-F:.]+|-) (?P<date>\d{4,17}) (?P<content_type>.*) "
ARC_HEADERS = {
    b"1": re.compile(_START + rb"(?P<length>\d+)"),
    b"2": re.compile(_START + rb"(?P<result>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<filename>\S+) (?P<length>\d+)"),
}
#: The end of an HTTP header; old servers sent plain line feeds.
HTTP_END = re.compile(rb"\r?\n\r?\n")
CAPTURE = (
    "record_id string, type string, uri string, ip string, date string, content_type string, payload_digest string, "
    "payload_bytes long, problem string"
)
CONTENT = "http binary, payload binary"
WARC_RECORD = (
    "record_id string, type string, uri string, date string, payload_digest string, payload_bytes long, problem string, "
    "refers_to string, refers_to_uri string, refers_to_date string, block binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member without a timestamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_records(records: DataFrame, folder: str, between: bytes) -> None:
    """Write the binary column of ``records``, gzip members, with ``between`` after each.

    The text writer copies bytes as they are and commits whole files only.
    """
    (name,) = records.columns
    separator = gzip_member(between).decode("latin-1")
    records.select(F.col(name).cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(folder)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a response, with the blank line after it, and the payload."""
    end = HTTP_END.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file; ``problem`` is null for sound ones."""

    def record(offset: int, kind: str, http: bytes, payload: bytes, problem: str | None, header: dict) -> dict:
        return {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>", "type": kind,
            "uri": header.get("uri", b"").decode("utf-8", "replace"), "ip": header.get("ip", b"0.0.0.0").decode(),
            "date": _iso(header.get("date", b"1970").decode()),
            "content_type": header.get("content_type", b"application/octet-stream").decode("latin-1"),
            "payload_digest": sha1(payload), "payload_bytes": len(payload), "http": http, "payload": payload, "problem": problem,
        }

    stream = _open(content)
    layout, skipped, skipped_at = ARC_HEADERS[b"1"], [], 0
    while True:
        offset = stream.tell()
        try:
            line = stream.readline()
            is_version = line.startswith(b"filedesc:")
            header = (ARC_HEADERS[b"1"] if is_version else layout).fullmatch(line.rstrip(b"\r\n"))
            body = stream.read(int(header["length"])) if header else b""
        except (EOFError, OSError, zlib.error) as error:
            yield record(offset, "metadata", b"", b"".join(skipped), f"the archive is damaged: {error}", {})
            return
        if line and not header:
            skipped_at = skipped_at if skipped else offset
            skipped += [line] if skipped or line.strip() else []
            continue
        if skipped:
            yield record(skipped_at, "metadata", b"", b"".join(skipped), "no header line", {})
            skipped = []
        if not line:
            return
        problem = "cut off" if len(body) < int(header["length"]) else None
        if is_version:
            layout = ARC_HEADERS.get(body[:1], layout)
            yield record(offset, "warcinfo", b"", body, problem, header.groupdict())
        elif body.startswith(b"HTTP/"):
            yield record(offset, "response", *split_http(body), problem, header.groupdict())
        else:
            yield record(offset, "resource", b"", body, problem, header.groupdict())


def _iso(digits: str) -> str:
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _parsed(spark: SparkSession, folder: str, parse, ddl: str) -> DataFrame:
    """Records of all files below a folder; only the columns of ``ddl`` leave the parser."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = folder.rstrip("/") + "/"
    schema = T.StructType.fromDDL(ddl)
    names = schema.names
    types = [TYPES[f.dataType.simpleString()] for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                held, size = [], 0
                for record in parse(name.as_py().rpartition(root)[2], content.as_py()):
                    held.append([record.get(n) for n in names])
                    size += sum(len(x) for x in held[-1] if isinstance(x, bytes))
                    if size > 16 << 20 or len(held) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return files.select("path", "content").mapInArrow(run, schema)


def warc_record(record: dict) -> bytes:
    """One WARC record without the blank lines after it."""
    kind, block = record["type"], record["http"] + record["payload"]
    extra = []
    if record["refers_to"]:
        kind, block = "revisit", record["http"]
        extra = [
            ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record["refers_to"]),
            ("WARC-Refers-To-Target-URI", record["refers_to_uri"]), ("WARC-Refers-To-Date", record["refers_to_date"]),
        ]
    content_type = {"response": "application/http; msgtype=response", "revisit": "application/http; msgtype=response"}
    headers = [
        ("WARC-Type", kind), ("WARC-Record-ID", record["record_id"]), ("WARC-Date", record["date"]),
        ("WARC-Target-URI", record["uri"]), ("WARC-IP-Address", record["ip"]), *extra,
        ("WARC-Payload-Digest", f"sha1:{record['payload_digest']}"), ("WARC-Block-Digest", f"sha1:{sha1(block)}"),
        *([("X-Problem", record["problem"])] if record["problem"] else []),
        ("Content-Type", content_type.get(kind, record["content_type"])), ("Content-Length", str(len(block))),
    ]
    if kind == "warcinfo" or not record["uri"]:
        headers = [h for h in headers if h[0] not in ("WARC-Target-URI", "WARC-IP-Address")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers), "\r\n"]).encode() + block


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Convert all ARC files of a folder to WARC files in a new folder.

    A first pass reads captures without their content and finds revisits: the
    capture with the smallest date, then URI and id, is the response.  The
    second pass writes the records.  Contents are shuffled only if the list of
    revisits is too large to broadcast.
    """
    captures = written(_parsed(spark, arc_folder, parse_arc, CAPTURE), "captures").where("type = 'response'")
    same = ["payload_digest", "payload_bytes"]
    first = captures.groupBy(*same).agg(F.min(F.struct("date", "uri", "record_id")).alias("first"), F.count("*").alias("n"))
    revisits = captures.join(first.where("n > 1"), same).where("record_id != first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"),
        F.col("first.uri").alias("refers_to_uri"), F.col("first.date").alias("refers_to_date"),
    )
    records = _parsed(spark, arc_folder, parse_arc, f"{CAPTURE}, {CONTENT}")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            members = [gzip_member(warc_record(row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])

    joined = records.join(written(revisits, "revisits"), "record_id", "left")
    write_records(joined.mapInArrow(build, "record binary"), warc_folder, b"\r\n\r\n")


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file, measured: digest and length are those of the payload found.

    A revisit has no payload, so its length is null and its digest as declared.
    """
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            field, _, value = line.decode("utf-8", "replace").partition(":")
            headers[field.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        kind, problem = headers.get("warc-type"), headers.get("x-problem")
        declared = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "revisit":
            digest, size = declared, None
        else:
            payload = split_http(block)[1] if kind == "response" else block
            digest, size = sha1(payload), len(payload)
            if declared not in (None, digest):
                problem = "the payload differs from its digest"
        yield {
            "record_id": headers.get("warc-record-id"), "type": kind,
            "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "payload_digest": digest, "payload_bytes": size, "problem": problem,
            "refers_to": headers.get("warc-refers-to"), "refers_to_uri": headers.get("warc-refers-to-target-uri"),
            "refers_to_date": headers.get("warc-refers-to-date"), "block": block,
        }


def read_warc(spark: SparkSession, folder: str, with_blocks: bool = True) -> DataFrame:
    """One row per record of the WARC files below a folder."""
    return _parsed(spark, folder, parse_warc, WARC_RECORD if with_blocks else WARC_RECORD.removesuffix(", block binary"))


def with_payloads(records: DataFrame) -> DataFrame:
    """WARC records in which revisits have the digest and length of the response that they refer to.

    Both stay null when the response is not among the records.
    """
    measured = ("payload_digest", "payload_bytes")
    found = records.where("type = 'response'").select(F.col("record_id").alias("refers_to"), *[F.col(c).alias(f"_{c}") for c in measured])
    is_revisit = F.col("type") == "revisit"
    joined = records.join(found, "refers_to", "left")
    return joined.select(*[F.when(is_revisit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in measured else c for c in records.columns])
