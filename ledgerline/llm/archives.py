"""Legacy ARC web archives as WARC: parse, convert, write and read back.

An ARC file starts with a version block that names the fields of all later header
lines. Each record is such a line, a payload of the length that the line declares,
and a line end. Conversion gives each record what WARC wants and ARC lacks: an
identifier (from file and offset, so that a repeated run makes the same), an ISO
time, a type and digests. What came over HTTP is a response, anything else (name
lookups, FTP, files) a resource. Records whose payload another one has become revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

#: Header fields by version, where a file's version block does not list them.
ARC_FIELDS = {
    "1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    "2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"),
}
RECORD = (
    "record_id string, uri string, ip string, date string, content_type string, http_header binary, "
    "payload binary, payload_bytes long, payload_digest string, block_digest string"
)
READ = "record_id string, record_type string, uri string, date string, refers_to string, refers_to_uri string, payload_bytes long, payload_digest string, payload binary"

#: Ends an HTTP header; old servers send bare line feeds.
BLANK_LINE = re.compile(rb"\n\r?\n")


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, with the blank line that ends it, and its payload."""
    blank = BLANK_LINE.search(content)
    end = blank.end() if blank else len(content)
    return content[:end], content[end:]


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of each record of an ARC file, the version block left out.

    Values with spaces can't be told apart in a header line; the URL takes the
    surplus, since it alone is free text. An empty line between records is
    skipped; a cut last record ends where the file does.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").strip("\r")
        if not line:
            at = end + 1
            continue
        version_block = line.startswith("filedesc://")
        names = ARC_FIELDS["1"] if version_block else fields
        values = line.split(" ")
        surplus = len(values) - len(names)
        if surplus < 0 or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line at offset {at}: {line[:200]!r}")
        found = dict(zip(names, [" ".join(values[: surplus + 1]), *values[surplus + 1 :]], strict=True))
        length = int(found["Archive-length"])
        body = content[end + 1 : end + 1 + length]
        if version_block:
            lines = body.decode("utf-8", "replace").split("\n")
            listed = tuple(lines[1].split()) if len(lines) > 1 else ()
            fields = listed if "Archive-length" in listed else ARC_FIELDS.get(lines[0][:1], ARC_FIELDS["1"])
        else:
            yield at, found, body
        at = end + 1 + length


def _converted(path: str, offset: int, fields: dict[str, str], content: bytes) -> dict:
    header, payload = _split_http(content) if content.startswith(b"HTTP/") else (b"", content)
    day = fields["Archive-date"].ljust(14, "0")
    return {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>",
        "uri": fields["URL"], "ip": fields["IP-address"], "content_type": fields["Content-type"],
        "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
        "http_header": header, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload), "block_digest": digest(content),
    }


def convert_arc(files: DataFrame) -> DataFrame:
    """A row for each record of ARC files (path, content), with what its WARC record needs.

    Files are as Spark's ``binaryFile`` source gives them, plain or gzipped. A
    null or empty file has no records; a malformed header line is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = []
                for offset, fields, body in arc_records(content.as_py() or b""):
                    rows.append(_converted(path, offset, fields, body))
                    if len(rows) == 500:
                        yield _batch(rows, RECORD)
                        rows = []
                yield _batch(rows, RECORD)

    return files.select("path", "content").mapInArrow(run, RECORD)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in (part.split() for part in schema.split(","))]))


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Add record_type, and for revisits the identifier and address of the record with an equal payload.

    Of records with equal payloads of at least ``least_bytes``, the first by
    ``order`` (ties by identifier) keeps it. An HTTP address makes a response even
    without an HTTP header, which the protocol's first version didn't have.
    """
    records = records.withColumn("place", F.struct(order.alias("order"), "record_id", "uri"))
    first = records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes").agg(F.min("place").alias("first"))
    joined = records.join(first, ["payload_digest", "payload_bytes"], "left")
    again = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    over_http = F.coalesce(F.col("uri").rlike("^(?i)https?:"), F.lit(False)) | (F.length("http_header") > 0)
    return joined.select(
        *(c for c in records.columns if c != "place"), F.when(again, "revisit").when(over_http, "response").otherwise("resource").alias("record_type"),
        F.when(again, F.col("first.record_id")).alias("refers_to"), F.when(again, F.col("first.uri")).alias("refers_to_uri"),
    )


def write_warc(records: DataFrame, path: str, file_records: int = 2000) -> None:
    """Write records with their types as gzipped WARC files.

    Spark's text writer sets the two line ends that close each record; revisits
    keep their HTTP header and leave out the payload.
    """
    end = "\r\n"
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(end)), F.lit(""))
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    own_type = F.when(F.col("content_type").contains("/"), F.col("content_type")).otherwise("application/octet-stream")
    block_type = F.when(F.length("http_header") > 0, "application/http; msgtype=response").otherwise(own_type)
    header = F.concat(
        F.lit(f"WARC/1.1{end}"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.col("ip")), field("WARC-Profile", profile),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), field("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        field("Content-Type", block_type), field("Content-Length", F.length(block).cast("string")), F.lit(end),
    )
    lines = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    lines.write.option("lineSep", end * 2).option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while content.startswith(b"WARC/", at):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        yield fields, content[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of a folder of WARC files.

    A revisit's payload is null and its size what its HTTP header claims, if that is a
    number; `with_revisit_sizes` puts in the true one.
    """

    def row(fields: dict[str, str], block: bytes) -> dict:
        http = fields.get("content-type", "").lower().startswith("application/http")
        header, payload = _split_http(block) if http else (b"", block)
        revisit = fields["warc-type"] == "revisit"
        sizes = [int(size) for size in re.findall(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", header)]
        return {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"), "date": fields["warc-date"],
            "refers_to": fields.get("warc-refers-to"), "refers_to_uri": fields.get("warc-refers-to-target-uri"),
            "payload_bytes": (sizes or [None])[0] if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload), "payload": None if revisit else payload,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    rows.append(row(fields, block))
                    if len(rows) == 500:
                        yield _batch(rows, READ)
                        rows = []
                yield _batch(rows, READ)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, READ)


def with_revisit_sizes(records: DataFrame) -> DataFrame:
    """Give revisits among the records of `read_warc` the payload size of the record they refer to.

    Those that refer to a record outside the table keep the size they have. The
    records are stored first, so leave out the payload column if it isn't needed.
    """
    records = stored(records)
    targets = records.where("record_type <> 'revisit'").groupBy(F.col("record_id").alias("target")).agg(F.max("payload_bytes").alias("true_bytes"))
    sizes = stored(targets)  # a plain table on this side lets Spark split a target with very many revisits
    joined = records.join(sizes, (F.col("record_type") == "revisit") & (F.col("refers_to") == F.col("target")), "left")
    return joined.withColumn("payload_bytes", F.coalesce("true_bytes", "payload_bytes")).select(*records.columns)
