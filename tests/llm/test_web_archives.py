from __future__ import annotations

import base64
import gzip
import hashlib
import http.client
import io

import pyarrow as pa
import pytest
from pyspark.sql.datasource import StringEndsWith
from pyspark.sql.types import StructType

from kinwalk.llm import queries, queries_sql, warc_source
from kinwalk.llm.warc_records import (
    format_record,
    gzip_member,
    payload_digest,
    read_records,
)
from kinwalk.llm.warc_source import WarcReader, WarcWriter, _to_arrow_uri, read_warc
from kinwalk.llm.web_archives import read_pages, write_pages
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import run_checks_concurrently, make_text

# All records are synthetic. The second block contains bytes that look like another WARC record.
BLOCKS = [
    b"",
    b"x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    make_text(1, 50_000).encode(),
    b"last",
]
TYPES = ["warcinfo", "request", "response", "metadata"]
RECORDS = [
    format_record(
        {
            "WARC-Type": record_type,
            "WARC-Target-URI": f"http://example.com/{record_type}" if block else None,
        },
        block,
    )
    for record_type, block in zip(TYPES, BLOCKS)
]
FILES = {
    "plain.warc": b"".join(RECORDS),
    "sized.warc.gz": b"".join(map(gzip_member, RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture
def archives(spark, tmp_path) -> str:
    warc_source.register(spark)
    for name, content in {**FILES, "unfinished.warc.open": b"WARC/1."}.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.mark.parametrize("name", FILES)
def test_reads_selected_blocks_from_any_compression_layout(name):
    for selected_types in (TYPES, [], ["request", "metadata"], ["response"]):
        records = read_records(
            io.BytesIO(FILES[name]),
            lambda record: record.fields["warc-type"] in selected_types,
        )
        assert [record.block for record in records] == [
            b if t in selected_types else None for t, b in zip(TYPES, BLOCKS)
        ]
    for read_block in (True, False):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(FILES[name][:-500]), lambda _: read_block))


def test_members_are_valid_gzip_and_folded_headers_are_parsed():
    assert gzip.decompress(FILES["sized.warc.gz"]) == FILES["plain.warc"]
    folded = (
        b"WARC/1.0\r\nA: one\r\n\ttwo\r\na: three\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    )
    assert next(read_records(io.BytesIO(folded), bool)).fields["a"] == "one two, three"


def test_partitions_pack_files_and_prune_by_name(archives):
    def count_files_per_partition(partition_bytes, *filters):
        reader = WarcReader(
            archives, StructType.fromDDL("record_type string"), partition_bytes
        )
        assert not reader.pushFilters(list(filters))
        return [len(partition.value) for partition in reader.partitions()]

    assert count_files_per_partition(1) == [1, 1, 1, 1] and count_files_per_partition(
        1 << 30
    ) == [4]
    assert count_files_per_partition(1 << 30, StringEndsWith(("file",), ".gz")) == [3]


def test_predicate_pushdown_follows_sql_semantics(spark, archives):
    def check(condition, expected):
        result_df = read_warc(spark, archives, condition).select("record_type")
        assert_rows_equal(
            result_df, [(record_type,) for record_type in expected.split()] * len(FILES)
        )

    run_checks_concurrently(
        spark,
        lambda: check(
            "record_type IN ('request', 'response') AND length(payload) < 99", "request"
        ),
        lambda: check("NOT target_uri LIKE '%request'", "response metadata"),
        lambda: check("target_uri IS NULL", "warcinfo"),
        lambda: check(
            "content_length > 4 AND record_type LIKE 're%'", "request response"
        ),
    )


def test_same_dataframe_can_be_queried_with_and_without_predicates(spark, archives):
    for records in (
        read_warc(spark, archives),
        spark.read.format("warc").load(archives),
    ):
        requests = records.filter("record_type = 'request'")
        assert [requests.count(), records.count(), records.union(requests).count()] == [
            4,
            16,
            20,
        ]


def test_converts_hadoop_uri_schemes_to_arrow():
    assert (
        _to_arrow_uri("s3a://crawl/s3a:") == "s3://crawl/s3a:"
        and _to_arrow_uri("hdfs:///crawl") == "hdfs:///crawl"
    )


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the response payload, well past its header.
    members = [bytearray(gzip_member(record)) for record in RECORDS]
    members[2][20_000:20_100] = bytes(100)
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    non_response_df = read_warc(spark, str(tmp_path), "record_type <> 'response'")
    assert_rows_equal(
        non_response_df.select("payload"),
        [(block,) for block in BLOCKS if block != BLOCKS[2]],
    )
    assert read_warc(spark, str(tmp_path), with_blocks=False).count() == 4
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(b"".join(members)), bool))


def test_only_committed_task_attempts_are_finalized(tmp_path):
    writer = WarcWriter(str(tmp_path), gzip=False, file_bytes=1)
    batches = [pa.record_batch({"payload": [b"a", b"b"]})]
    writer.write(iter(batches))
    writer.abort([writer.write(iter(batches)), None])
    writer.commit([writer.write(iter(batches))])
    assert sorted(file.suffix for file in tmp_path.iterdir()) == [
        ".open",
        ".open",
        ".warc",
        ".warc",
    ]


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    long_html = make_text(2, 60_000)
    rows = [
        (5, "u5", "<p>é"),
        (2, "u2\r\nWARC-Type: x", "<p>é"),
        (7, None, None),
        (8, "u8", ""),
        (9, "u9", long_html),
    ]
    rows += [(None, "nameless", "<p>é"), rows[0], rows[4]]
    pages = spark.createDataFrame(
        rows, "page_id int, url string, html string"
    ).selectExpr("*", "0 AS content")

    def check(name, original_ids, **options):
        def build_expected_row(page_id, url, html):
            payload = (html or "").encode()
            original_id = original_ids.get(page_id)
            record_type, stored_payload = (
                ("revisit", None) if original_id else ("response", payload)
            )
            url = url and url.replace("\r\n", "%0D%0A")
            return (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                payload_digest(payload),
                stored_payload,
            )

        write_pages(pages, str(tmp_path / name), **options)
        assert_rows_equal(
            read_pages(spark, str(tmp_path / name)),
            [build_expected_row(*page) for page in rows],
        )

    def check_empty():
        write_pages(pages.limit(0), str(tmp_path / "empty"))
        assert_rows_equal(read_pages(spark, str(tmp_path / "empty")), [])

    run_checks_concurrently(
        spark,
        lambda: check("all", {5: 2, 8: 7}),
        lambda: check("not small", {5: 2}, min_revisit_bytes=5, compression="none"),
        check_empty,
    )


def parse_with_stdlib(archive: bytes):
    """Yield each record's headers and HTTP body, using only the standard library."""
    stream = io.BytesIO(gzip.decompress(archive))
    while version := stream.readline():
        headers = http.client.parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
        yield headers, block.partition(b"\r\n\r\n")[2]


def test_archives_are_readable_by_independent_parser(spark, tmp_path):
    html = {
        1: "<p>é",
        2: BLOCKS[1].decode(),
        3: "<p>é",
        4: None,
        5: "",
        6: make_text(3, 30_000),
    }
    original_ids = {3: 1, 5: 4}
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in html.items()
    ]
    write_pages(
        spark.createDataFrame(rows, "page_id int, url string, html string"),
        str(tmp_path),
    )

    parsed = [
        record
        for file in tmp_path.glob("*.warc.gz")
        for record in parse_with_stdlib(file.read_bytes())
    ]
    records = {int(headers["Page-ID"]): (headers, body) for headers, body in parsed}
    assert len(parsed) == len(html) and records.keys() == html.keys()
    for page_id, (headers, body) in records.items():
        payload = (html[page_id] or "").encode()
        assert (
            headers["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (
            headers["WARC-Target-URI"] == f"http://example.com/{page_id}"
            and headers["WARC-Date"]
        )
        if page_id in original_ids:
            assert (headers["WARC-Type"], body) == ("revisit", b"")
            assert (
                headers["WARC-Refers-To"]
                == records[original_ids[page_id]][0]["WARC-Record-ID"]
            )
        else:
            assert (headers["WARC-Type"], body) == ("response", payload)


def test_archived_pages_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries_sql.ARCHIVED_PAGES, data_dir
    )
