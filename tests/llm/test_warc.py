import hashlib
import io
import struct

import pytest
import zstandard

from tests.llm import corpus
from tests.llm.corpus import random_text, read_sample_rows
from tests.support import create_df, values
from vitals.llm import queries
from vitals.llm.files import to_arrow_uri, published_file
from vitals.llm.warc import read_warc, restore_payloads, write_warc
from vitals.llm.warc_records import format_record, read_records, train_dictionary

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-06-30T00:00:00Z"


def test_pages_round_trip_as_response_or_revisit_records(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_sample_rows(data_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        record_type = "response" if original_id is None else "revisit"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                record_type,
                original_id,
                page["url"],
            )
        )
    assert values(queries.warc_archives(spark, data_dir)) == expected


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(
    spark, data_dir, tmp_path
):
    index = write_warc(
        queries.read_table(spark, data_dir, "pages"), str(tmp_path / "warc")
    ).collect()
    bytes_without_dictionary = 0
    for entry in index:
        archive = (tmp_path / "warc" / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: ") and record.endswith(
            b"\r\n\r\n"
        )
        assert (
            next(read_records(io.BytesIO(archive), entry.offset))["page_id"]
            == entry.page_id
        )
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.8 * bytes_without_dictionary


def test_edge_case_rows_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    rows = [
        (7, "http://a/7", large_html),
        (3, "http://a/3", large_html),
        (3, "http://a/3", large_html),
        (None, None, large_html),
    ]
    rows += [
        (1, "http://a/ é\r\nWARC-Type: x", small_html),
        (2, "", small_html),
        (4, None, None),
        (5, "u", ""),
        (6, "u", warc_like_html),
    ]
    rows += [(8, "u", random_text(1, 300_000)), (7, "http://a/7", large_html)]
    output_dir = str(tmp_path / "with space")
    write_warc(corpus.create_edge_case_df(spark, rows, PAGES_SCHEMA), output_dir)
    records_df = read_warc(spark, output_dir)
    assert values(
        records_df.filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload",
    ) == [(page_id, 3, 100, None) for page_id in (None, 7, 7)]
    restored_rows = restore_payloads(records_df).collect()
    assert sorted(
        ((row.page_id, row.payload.decode()) for row in restored_rows), key=str
    ) == sorted(((page_id, html or "") for page_id, _, html in rows), key=str)
    assert {
        row.page_id: row.url for row in restored_rows if row.page_id in (1, 2, 4)
    } == {
        1: "http://a/%20é%0D%0AWARC-Type:%20x",
        2: None,
        4: None,
    }


@pytest.mark.parametrize("pages", [0, 1])
def test_single_page_dictionary_covers_full_payload_on_mounted_path(
    spark, tmp_path, mounted, pages
):
    html = random_text(1, 9_000)
    index_df = write_warc(
        create_df(spark, PAGES_SCHEMA, [(1, "u", html)] * pages), f"{mounted}/new/warc"
    )
    assert (
        values(read_warc(spark, f"{mounted}/new/warc"), "payload")
        == [(html.encode(),)] * pages
    )
    for entry in index_df.collect():
        assert struct.unpack_from(
            "<I", (tmp_path / "new" / "warc" / entry.file).read_bytes()
        ) == (0x184D2A5D,)
        assert entry.length < len(html) / 100


@pytest.mark.parametrize("count", [1, 2, 5, 7, 8, 9, 20, 1_000])
def test_dictionary_improves_compression_for_any_record_count(count):
    record = format_record(None, None, b"", DATE)
    dictionary = zstandard.ZstdCompressionDict(
        train_dictionary([record] * count, 112_640)
    )
    assert len(zstandard.ZstdCompressor(dict_data=dictionary).compress(record)) < len(
        zstandard.compress(record)
    )


def test_to_arrow_uri_maps_hadoop_schemes_and_rejects_unsupported_ones():
    assert to_arrow_uri("s3a://bucket/a.blob.b") == "s3://bucket/a.blob.b"
    assert (
        to_arrow_uri("wasbs://box@name.blob.example/a")
        == "abfss://box@name.dfs.example/a"
    )
    with pytest.raises(ValueError, match="Tasks cannot open ftp:"):
        to_arrow_uri("ftp://example/a")


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda record: record.replace(b"<p>", b"<b>"), "stated digest"),
        (lambda record: record[:-9], "cut short"),
    ],
)
def test_corrupt_record_raises_error(damage, message):
    # The record is corrupted on purpose for this test.
    with pytest.raises(ValueError, match=message):
        list(
            read_records(
                io.BytesIO(
                    zstandard.compress(
                        damage(format_record(1, "u", b"<p>abc</p>", DATE))
                    )
                )
            )
        )


def test_failed_task_publishes_no_file_and_retry_succeeds(tmp_path):
    with pytest.raises(InterruptedError), published_file(
        tmp_path.as_uri(), "part-0"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert list(tmp_path.glob("part-*")) == []
    with published_file(tmp_path.as_uri(), "part-0") as file:
        file.write(b"whole")
    assert (tmp_path / "part-0").read_bytes() == b"whole"
