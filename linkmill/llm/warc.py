"""Read and write WARC archives compressed with a Zstandard dictionary (``.warc.zst``).

Each file starts with a skippable frame containing the dictionary. Every record is a separate frame, which allows
random access by offset while still compressing content shared across pages. Records follow WARC 1.1 (ISO 28500),
and the framing follows the IIPC's "Zstandard Compression for WARC Files".
"""

import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    sha2,
    substring,
    substring_index,
    when,
    xxhash64,
)

from linkmill.functions.identifiers import stable_uuid
from linkmill.llm.batches import (
    arrow_schema,
    to_record_batch,
    split_batches,
    ship_package,
)
from linkmill.operators.skew import salted_join
from linkmill.sources import files

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A skippable frame starts with one of sixteen magic numbers and its length. One magic number marks the dictionary.
FRAME_HEADER = struct.Struct("<II")
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

# Records move between Spark and Python in chunks of CHUNK_BYTES. The decompressor reads READ_BYTES at a time.
CHUNK_BYTES = 4 << 20
READ_BYTES = 16 << 10

# Maximum number of bytes per sampled record used to train the dictionary.
SAMPLE_BYTES = 16 << 10

_FRAMES_SCHEMA = "archive string, offset bigint, length bigint, header string, http_header string, payload binary"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 2_000,
    archive_bytes: int = 128 << 20,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new directory.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the smallest page_id is stored as a response record and the others as revisit records. Each archive holds up to
    about ``archive_bytes`` of uncompressed records. The dictionary is trained on a hash-based sample of at most
    ``sample_records`` records, and is omitted if the sample is too small.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. Whitespace in a url is
    percent-encoded. A page with a null id is stored as a response that no revisit refers to. Duplicate rows produce
    duplicate records, and an empty DataFrame produces a directory with no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        _target_uri(col("url")).alias("uri"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    dictionary = _train_dictionary(
        captures, date, dictionary_bytes, sample_records, level
    )

    originals = (
        captures.filter(
            col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "uri")).alias("original"),
            count("*").alias("key_rows"),
        )
        .filter("key_rows > 1")
    )
    record = when(
        col("original.page_id") < col("page_id"), _build_revisit_record(date)
    ).otherwise(_build_response_record(date))
    records = salted_join(captures, originals, "digest", "page_id", "left").select(
        record.alias("record")
    )

    chunk_bytes = min(CHUNK_BYTES, archive_bytes)
    chunks_per_file = archive_bytes // chunk_bytes

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compress_batches(
            split_batches(batches, chunk_bytes), dictionary, level, chunks_per_file
        )

    # Use Spark's text writer: it supports any file system and commits the output of exactly one attempt per task.
    ship_package(spark)
    chunks = records.mapInArrow(compress, "chunk binary").select(
        col("chunk").cast("string")
    )
    chunks.write.option("maxRecordsPerFile", chunks_per_file).text(
        path, compression="none", lineSep="\n"
    )
    files.change_suffixes(spark, path, ".txt", SUFFIX)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives in a directory. Each task loads whole compressed archives but buffers only a few records.

    Returns ``archive``, the ``offset`` and ``length`` of the record's frame, ``record_type``, ``record_id``,
    ``page_id``, ``url``, ``refers_to`` (the page a revisit refers to), ``payload`` (null for a revisit),
    and the ``payload_bytes`` and ``payload_digest`` of the full payload. The last two are computed from the stored
    payload for a response and read from the headers for a revisit. A corrupt or truncated record fails the job.
    """
    schema = arrow_schema(_FRAMES_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for offset, length, record in iter_frames(
                    memoryview(content.as_buffer())
                ):
                    rows.append((archive_path, offset, length, *_split_record(record)))
                    buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield to_record_batch(zip(*rows), schema)
                        rows, buffered_bytes = [], 0
        yield to_record_batch(zip(*rows), schema)

    ship_package(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    payload = when(_extract_header_field("WARC-Type") != "revisit", col("payload"))
    declared_bytes = _extract_header_field("Content-Length", "http_header").cast(
        "bigint"
    )
    declared_digest = substring_index(
        _extract_header_field("WARC-Payload-Digest"), ":", -1
    )
    return (
        archives.select("path", "content")
        .mapInArrow(parse_archives, _FRAMES_SCHEMA)
        .select(
            "archive",
            "offset",
            "length",
            _extract_header_field("WARC-Type").alias("record_type"),
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            _extract_header_field("Page-ID").cast("bigint").alias("page_id"),
            _extract_header_field("WARC-Target-URI").alias("url"),
            _extract_header_field("Refers-To-Page-ID")
            .cast("bigint")
            .alias("refers_to"),
            payload.alias("payload"),
            coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
            coalesce(sha2(payload, 256), declared_digest).alias("payload_digest"),
        )
    )


def iter_frames(archive: memoryview | bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = FRAME_HEADER.unpack_from(archive, offset)
        if (magic & ~0xF) == SKIPPABLE_MAGIC:
            end = offset + FRAME_HEADER.size + size
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[end - size : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = (
                        zstandard.ZstdDecompressor()
                        .decompressobj()
                        .decompress(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
        else:
            frame = decompressor.decompressobj()
            parts = []
            end = offset
            while not frame.eof:
                if end == len(archive):
                    raise EOFError(
                        f"the archive ends within the record at offset {offset}"
                    )
                parts.append(frame.decompress(archive[end : end + READ_BYTES]))
                end = min(end + READ_BYTES, len(archive))
            end -= len(frame.unused_data)
            yield offset, end - offset, b"".join(parts)
        offset = end


def _compress_batches(
    batches: Iterator[pa.RecordBatch],
    dictionary: bytes,
    level: int,
    chunks_per_file: int,
) -> Iterator[pa.RecordBatch]:
    """Compress each batch of records into one row of frames. The first chunk of each file starts with the dictionary.

    Each chunk ends with the header of a one-byte skippable frame, so readers skip the line feed the writer appends.
    """
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )
    dictionary_frame = (
        FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    for chunk_idx, batch in enumerate(batches):
        frames = [dictionary_frame if chunk_idx % chunks_per_file == 0 else b""]
        frames += map(compressor.compress, batch["record"].to_pylist())
        frames.append(FRAME_HEADER.pack(SKIPPABLE_MAGIC, 1))
        yield pa.record_batch([pa.array([b"".join(frames)])], ["chunk"])


def _train_dictionary(
    captures: DataFrame, date: str, size: int, sample_records: int, level: int
) -> bytes:
    """Train a Zstandard dictionary on sampled records. Return empty bytes if the sample is too small."""
    stride = max(1, -(-captures.count() // sample_records))
    sampled_captures = captures.filter(
        pmod(xxhash64("page_id", "uri"), lit(stride)) == 0
    )
    sample = (
        sampled_captures.select(
            substring(_build_response_record(date), 1, SAMPLE_BYTES)
        )
        .limit(sample_records)
        .collect()
    )
    try:
        return zstandard.train_dictionary(
            size, sorted(bytes(record) for (record,) in sample), level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the url, which could otherwise terminate its header line."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _record_id(page_id_col: str) -> Column:
    return concat(lit("<urn:uuid:"), stable_uuid(page_id_col, "digest"), lit(">"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a binary header from the first line, one line per non-null field and a trailing blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _build_record(
    record_type: str, date: str, body: Column, extra_fields: dict[str, Column | str]
) -> Column:
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        **extra_fields,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )


def _build_response_record(date: str) -> Column:
    return _build_record("response", date, col("payload"), {})


def _build_revisit_record(date: str) -> Column:
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id("original.page_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": col("original.page_id"),
    }
    return _build_record("revisit", date, lit(b""), revisit_fields)


def _split_record(record: bytes) -> tuple[str, str, bytes]:
    """Split a record into its WARC header, HTTP header (empty if absent) and payload."""
    warc_header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    http_header, _, payload = (
        block.partition(b"\r\n\r\n")
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    return warc_header.decode(errors="replace"), http_header.decode("latin-1"), payload


def _extract_header_field(name: str, header_col: str = "header") -> Column:
    return nullif(regexp_extract(header_col, rf"(?i)\r\n{name}: *([^\r]*)", 1), lit(""))
