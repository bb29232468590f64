"""A content-addressed archive of WARC records (ISO 28500).

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads keyed by
SHA-256. ``heads`` stores the exact bytes preceding each record's payload: the WARC header and any
HTTP header. Joining the two tables reconstructs the original records byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    format_string,
    get,
    instr,
    left,
    lit,
    lower,
    lpad,
    position,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from wordahead.llm.frames import let, staged, encode_utf8, materialize_table
from wordahead.operators.skew import prepare_for_skew_join
from wordahead.runtime import distribute_package

HEADER_TERMINATOR = "\r\n\r\n"
DEFAULT_DATE = "1970-01-01T00:00:00Z"
_RECORDS_PER_BATCH = 64
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class WarcArchive:
    spark: SparkSession
    folder: str

    def write_records(self, records: DataFrame, record_column: str = "record") -> None:
        """Create the archive from complete WARC records of any type.

        Null records are skipped, duplicates are preserved, and a malformed record fails the job.
        """
        non_null = records.select(col(record_column).alias("record")).dropna()
        with_offsets = non_null.select(
            "record", _payload_offset(col("record")).alias("length")
        )
        offset = col("length")
        payload = substring(
            "record", offset + 1, F.length("record") - offset - len(HEADER_TERMINATOR)
        )
        headers = with_offsets.select(
            substring("record", 1, offset).alias("head"),
            _address(payload).alias("sha256"),
            lit(True).alias("holds_payload"),
        )
        self._write(headers, with_offsets.select(payload.alias("payload")))

    def write_pages(
        self, pages: DataFrame, min_revisit_bytes: int = 0, date: str = DEFAULT_DATE
    ) -> None:
        """Create the archive with one record per ``(page_id, url, html)`` row.

        Among pages with an identical payload of at least ``min_revisit_bytes``, the page with the
        highest id becomes a response record and the others become revisit records. Rows tied for
        that id and rows with a null id are also responses. Null HTML becomes an empty payload, a
        null URL becomes ``about:blank``, and line breaks and spaces in URLs are percent-encoded.
        """
        payload = encode_utf8("html")
        page_digests = pages.select(
            "page_id",
            _escape_header_url(coalesce("url", lit("about:blank"))).alias("url"),
            F.length(payload).alias("length"),
            _address(payload).alias("sha256"),
            base32_sha1(payload).alias("sha1"),
        )
        page_digests = staged(page_digests, "page-digests")
        originals = page_digests.groupBy("sha256").agg(
            F.max(struct("page_id", "url")).alias("original")
        )
        is_revisit = coalesce(
            (col("length") >= min_revisit_bytes)
            & (col("page_id") < col("original.page_id")),
            lit(False),
        )
        headers = page_digests.join(prepare_for_skew_join(originals), "sha256").select(
            _build_record_header(is_revisit, date).alias("head"),
            "sha256",
            (~is_revisit).alias("holds_payload"),
        )
        self._write(headers, pages.select(payload.alias("payload")))

    def read(self) -> DataFrame:
        """Return ``(record, head, payload)`` per record, resolving the payloads of revisits.

        Each payload is verified against its digest; a missing or corrupt payload fails the job.
        """
        headers = self.spark.read.parquet(f"{self.folder}/heads")
        payloads = self.spark.read.parquet(f"{self.folder}/payloads")
        valid_payloads = payloads.filter(_address(col("payload")) == col("sha256"))
        error_message = concat(lit("payload is missing or damaged: "), F.hex("sha256"))
        joined = headers.join(valid_payloads, "sha256", "left").withColumn(
            "payload", coalesce("payload", raise_error(error_message))
        )
        inline_payload = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
        record = concat("head", inline_payload, lit(HEADER_TERMINATOR.encode()))
        return joined.select(record.alias("record"), "head", "payload")

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write both tables, deduplicating payloads by content so hash collisions are detected.

        Headers are written last so that a partially written archive cannot be read as complete.
        """
        deduplicated = payloads.distinct().select(
            _address(col("payload")).alias("sha256"), "payload"
        )
        stored = materialize_table(deduplicated, f"{self.folder}/payloads")
        if not stored.groupBy("sha256").count().filter("count > 1").isEmpty():
            raise ValueError(
                f"different payloads have the same digest in {self.folder}"
            )
        materialize_table(headers, f"{self.folder}/heads")


def get_header_field(record: Column, name: str) -> Column:
    """Extract a field from the WARC header of ``record``, or null if the field is missing."""
    header = substring_index(record.cast("string"), HEADER_TERMINATOR, 1)
    values = regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)"))
    return get(values, 0)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_pages``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def base32_sha1(payload: Column) -> Column:
    """Compute the conventional WARC payload digest: SHA-1 encoded as uppercase Base32."""

    def to_base32hex(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*(lpad(group, 8, "0") for group in groups))

    return translate(let(sha1(payload), to_base32hex), *_BASE32_DIGITS)


def export_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the ``record`` column to a new directory, with one WARC file per partition."""
    body = substring("record", 1, F.length("record") - len(HEADER_TERMINATOR)).cast(
        "string"
    )
    records.select(body).write.text(
        output_dir, compression=compression, lineSep=HEADER_TERMINATOR
    )


def import_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, one row per ``record``. Each file must fit in memory."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (content.as_py() for batch in batches for content in batch["content"])
        for content in files:
            for records in batched(_iter_records(content), _RECORDS_PER_BATCH):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    distribute_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "record binary")


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    stream = gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
    while header := stream.readline():
        while not header.endswith(HEADER_TERMINATOR.encode()) and (
            line := stream.readline()
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not length_match:
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        body = stream.read(length := int(length_match[1]) + len(HEADER_TERMINATOR))
        if len(body) < length:
            raise ValueError(f"WARC record is cut off: {header[:200]!r}")
        yield header + body


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _payload_offset(record: Column) -> Column:
    """Return the byte offset of a record's payload. Invalid record framing fails the job."""

    def compute_offset(text: Column) -> Column:
        terminator_length = len(HEADER_TERMINATOR)
        header_end = instr(text, HEADER_TERMINATOR) + terminator_length - 1
        http_header_end = (
            position(lit(HEADER_TERMINATOR), text, header_end + 1)
            + terminator_length
            - 1
        )
        block_end = F.length(record) - terminator_length
        content_length = get_header_field(text, "Content-Length").try_cast("long")
        is_framed = text.startswith("WARC/") & text.endswith(HEADER_TERMINATOR)
        is_http = lower(get_header_field(text, "Content-Type")).startswith(
            "application/http"
        )
        offset = when(
            is_http & (http_header_end <= block_end), http_header_end
        ).otherwise(header_end)
        error_message = concat(lit("not a WARC record: "), left(text, lit(80)))
        return when(
            is_framed & (header_end + content_length == block_end), offset
        ).otherwise(raise_error(error_message))

    # Latin-1 maps every byte to one character, so character offsets equal byte offsets.
    return let(decode(record, "ISO-8859-1"), compute_offset)


def _escape_header_url(url: Column) -> Column:
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _build_record_header(is_revisit: Column, date: str) -> Column:
    def format_record_id(id_column: str) -> Column:
        return format_string("<urn:page:%s:%s>", id_column, "sha1")

    http_header = format_string(
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: %d{HEADER_TERMINATOR}",
        "length",
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, profile),
        "WARC-Refers-To": when(is_revisit, format_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + when(is_revisit, 0).otherwise(col("length")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )
