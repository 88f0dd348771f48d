import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from casemill.llm.warc import (
    DICTIONARY_FRAME_MAGIC,
    build_payload_index,
    read_archives,
    write_archives,
)
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import make_df, rows

ARCHIVE_TIMESTAMP = datetime(2025, 3, 4, 12, tzinfo=UTC)


def write_test_archives(spark, output_dir, pages, **options):
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", pages).coalesce(1)
    )
    return write_archives(pages_df, str(output_dir), ARCHIVE_TIMESTAMP, **options)


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_copy(
    spark, tmp_path, without_broadcast
):
    large_html, small_html = "é" * 500, "a" * 999
    # The URLs and the page that mimics a WARC record are synthetic test data.
    cases = [
        (1, "http://a.example/1", large_html, "revisit", 3),
        (2, "http://a.example/two words\r\nWARC-Type: x", large_html, "revisit", 3),
        (3, None, large_html, "response", None),
        (3, None, large_html, "response", None),
        (None, "http://a.example/", large_html, "revisit", 3),
        (4, "http://b.example/", small_html, "response", None),
        (5, "http://b.example/", small_html, "response", None),
        (6, "", None, "response", None),
        (7, "http://c.example/ü", "", "response", None),
        (
            8,
            "http://c.example/",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
            "response",
            None,
        ),
        (8, "http://d.example/", generate_text("long", 200_000), "response", None),
    ]
    files_df = write_test_archives(
        spark, tmp_path / "web pages", [case[:3] for case in cases]
    )
    payloads = (
        (page_id, (html or "").encode(), *rest) for page_id, _, html, *rest in cases
    )
    expected = (
        (page_id, len(data), hashlib.sha1(data).hexdigest(), *rest)
        for page_id, data, *rest in payloads
    )
    assert Counter(rows(build_payload_index(read_archives(files_df)))) == Counter(
        expected
    )


def test_each_record_is_an_independent_frame_using_the_shared_dictionary(
    spark, tmp_path
):
    pages = [
        (
            n,
            f"http://site.example/{n}",
            f"<nav>{generate_text('menu', 200)}</nav>{generate_text(n, 30)}",
        )
        for n in range(300)
    ]
    write_test_archives(spark, tmp_path / "out", pages)
    [data] = [path.read_bytes() for path in (tmp_path / "out").iterdir()]
    assert data[:4] == DICTIONARY_FRAME_MAGIC == bytes.fromhex("5d2a4d18")
    dict_end = 8 + int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(data[8:dict_end])
    remaining = data[dict_end:]
    records = []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [record.split(b"\r\n")[1] for record in records] == [
        b"WARC-Type: warcinfo",
        *[b"WARC-Type: response"] * 300,
    ]
    assert (
        len(data) - dict_end
        < sum(len(zstandard.compress(record)) for record in records) / 2
    )


def test_rolls_over_files_at_size_limit_and_rejects_existing_output(spark, tmp_path):
    pages = [
        (page_id, "http://site.example/", generate_text(page_id, 20))
        for page_id in range(4)
    ]
    files_df = write_test_archives(spark, tmp_path / "out", pages, file_bytes=1)
    assert rows(files_df, "records") == [(1,)] * 4
    assert rows(read_archives(files_df), "page_id", "url", "payload") == [
        (*page[:2], page[2].encode()) for page in pages
    ]
    with pytest.raises(FileExistsError):
        write_test_archives(spark, tmp_path / "out", pages)


def test_reading_truncated_archive_raises(spark, tmp_path):
    files_df = write_test_archives(spark, tmp_path / "out", [(1, None, None)])
    [path] = (tmp_path / "out").iterdir()
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_archives(files_df).collect()
