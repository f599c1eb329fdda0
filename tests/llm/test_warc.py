"""Check that WARC archives round-trip losslessly for any split size."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from marginlens.errors import SettingsError
from marginlens.llm.warc import read_warc, write_warc
from marginlens.llm.warc_records import encode_page, read_records_in_range
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id long, url string, html string, payload string"
NOON = datetime(2024, 1, 5, 12, tzinfo=UTC)


def read_in_splits(data, split_bytes):
    reader = pa.BufferReader(data)
    offsets = range(0, len(data), split_bytes)
    return [
        record
        for start in offsets
        for record in read_records_in_range(reader, "a", start, start + split_bytes)
    ]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, as_if_large):
    rng = random.Random(19)
    htmls = [
        None,
        "",
        "<p>雪</p>",
        "WARC/1.1\r\n\r\n",
        generate_text(rng, 40_000),
        *(generate_text(rng, 200) for _ in range(20)),
    ]
    pages = [
        (i, f"http://example.com/{i}", rng.choice(htmls), "extra")
        for i in range(-5, 120)
    ]
    pages += [(200, None, "no url", None), (None, "u", "no url", None)]
    pages += [(201, "http://x/é\r\nPage-ID: 7", "odd url", None)] * 2
    output_dir = tmp_path / "an archive %20"
    assert write_warc(
        spark.createDataFrame(pages, PAGE_SCHEMA).repartition(2), str(output_dir)
    ) == len(pages)

    expected = Counter()
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other[0]
            for other in pages
            if other[0] is not None and (other[2] or "") == (html or "")
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        ] += 1
    for split_bytes in (2**25, 9000):
        records_df = read_warc(spark, str(output_dir), split_bytes)
        actual_df = records_df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        )
        assert Counter(map(tuple, actual_df.collect())) == expected

    headers = [row.headers for row in records_df.select("headers").collect()]
    response_ids = {
        fields["warc-record-id"]
        for fields in headers
        if fields["warc-type"] == "response"
    }
    assert {
        fields["warc-refers-to"]
        for fields in headers
        if fields["warc-type"] == "revisit"
    } <= response_ids
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )
    with pytest.raises(SettingsError):
        write_warc(spark.createDataFrame(pages, PAGE_SCHEMA), str(output_dir))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    htmls = ["ab", "ab", "abc", "abc"]
    pages_df = spark.createDataFrame(
        [(page_id, "u", html, None) for page_id, html in enumerate(htmls)], PAGE_SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: None, 2: 3, 3: None}


@pytest.mark.parametrize("split_bytes", [1, 2, 333, 10**6])
def test_splits_read_each_record_once_and_ignore_nested_archives(split_bytes):
    nested_archive = b"".join(
        encode_page(page_id, "inner", b"x", None, NOON) for page_id in (97, 98, 99)
    )
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 20,
        nested_archive,
        gzip.compress(b"no record"),
        b"last",
    ]
    records = [
        gzip.decompress(encode_page(1, "u", payload, None, NOON))
        for payload in payloads
    ]
    uncompressed = b"".join(
        gzip.compress(record, compresslevel=0) for record in records
    )
    assert nested_archive in uncompressed
    assert [
        record["payload"] for record in read_in_splits(uncompressed, split_bytes)
    ] == payloads


@pytest.mark.parametrize("split_bytes", [700, 50_000, 10**6])
def test_corrupted_archive_raises(split_bytes):
    rng = random.Random(20)
    data = b"".join(
        encode_page(page_id, "u", rng.randbytes(9000), None, NOON)
        for page_id in range(25)
    )
    # Synthetic archives, deliberately corrupted for this test.
    bit_flipped = [
        data[:i] + bytes([data[i] ^ 255]) + data[i + 1 :]
        for i in (0, 5000, 120_000, len(data) - 6)
    ]
    for corrupted in (data[:-1], data + b"junk", *bit_flipped):
        with pytest.raises(ValueError, match="no valid WARC record"):
            read_in_splits(corrupted, split_bytes)
