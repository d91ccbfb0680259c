import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from linkmill.llm import warc
from tests.llm.corpora import as_multiset, generate_words, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_TEMPLATE = (
    "<!DOCTYPE html><html><head><title>"
    + " ".join(generate_words("frame", 60))
    + "</title></head><body>{}</body></html>"
)

ROWS = [
    *(
        (
            n,
            f"https://example.org/{n}",
            HTML_TEMPLATE.format(" ".join(generate_words(n, 20))),
        )
        for n in range(200)
    ),
    *(
        (n, f"https://example.org/copy/{n}", HTML_TEMPLATE.format("the same"))
        for n in range(900, 300, -1)
    ),
    (1001, None, None),
    (1002, "", ""),
    (
        1003,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "HTTP/1.1 404\r\n\r\n\x00é😀\r\n\r\n",
    ),
    *((n, "https://example.org/short", "é" * 49 + "x") for n in (1004, 1005)),
    *(
        (n, "https://example.org/long-enough", "é" * 50)
        for n in (1007, 1006, 1006, None)
    ),
    (1008, "https://example.org/huge", " ".join(generate_words("huge", 60_000))),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    captured_at = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archives(
        table(spark, ROWS, PAGE_SCHEMA),
        str(path),
        captured_at=captured_at,
        archive_bytes=100_000,
    )
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return warc.read_archives(spark, str(folder)).collect()


def test_pages_round_trip_with_duplicates_as_revisit_records(records):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            len(payload) >= 100 and page_id is not None and canonical_id < page_id
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert as_multiset(
        [record[name] for name in columns] for record in records
    ) == as_multiset(expected)


def test_urls_are_sanitized_to_prevent_header_injection(records):
    urls = {record.page_id: record.url for record in records}
    assert urls[1001] == urls[1002] == "about:blank"
    assert urls[1003] == "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"


def test_records_are_readable_by_offset_using_archive_dictionary(folder, records):
    assert len(list(folder.glob("*.warc.zst"))) > 3
    size_with_dict = size_without_dict = 0
    for record in records:
        content = (folder / Path(record.archive).name).read_bytes()
        assert content[:4] == bytes.fromhex("5d2a4d18")
        dictionary = zstandard.ZstdCompressionDict(
            content[8 : 8 + int.from_bytes(content[4:8], "little")]
        )
        frame = content[record.offset : record.offset + record.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        header, _, block = decompressed.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2026-01-02T03:04:05Z\r\n" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
        if record.page_id in range(200):
            size_with_dict = size_with_dict + len(frame)
            size_without_dict = size_without_dict + len(
                zstandard.compress(decompressed)
            )
    assert size_with_dict < 0.5 * size_without_dict


def test_truncated_archive_raises_eof_error(folder, records):
    record = records[0]
    content = (folder / Path(record.archive).name).read_bytes()
    with pytest.raises(EOFError):
        list(warc.iter_frames(content[: record.offset + record.length - 3]))


@pytest.mark.parametrize("rows", [[], [(7, "https://example.org/", "<p>one</p>")]])
def test_round_trip_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    warc.write_archives(table(spark, rows, PAGE_SCHEMA), str(tmp_path / "few"))
    actual = warc.read_archives(spark, str(tmp_path / "few")).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert as_multiset(actual) == as_multiset(rows)
