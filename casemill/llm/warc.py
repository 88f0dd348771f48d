"""Read and write Zstandard-compressed WARC files with an embedded dictionary.

Each record is compressed as a separate frame to allow random access. Small frames compress poorly on their own,
so a dictionary is trained on a bounded sample of the records and stored as a skippable frame at the start of each
file. Payloads are deduplicated: one page stores the payload and its duplicates are written as revisit records.

Tasks stream the files directly, on any file system that pyarrow can open by URI.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from casemill.llm.frames import bounded_sample, store, utf8
from casemill.operators.skew import join_lookup
from casemill.sources.files import Folder, resolve_filesystem

MIN_REVISIT_BYTES = 1000

# Magic number of the skippable dictionary frame, and the WARC profile URI for identical-payload revisits.
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 110 << 10
_MIN_TRAINING_RECORDS = 16
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 1 << 30,
    level: int = 3,
    sample_records: int = 2000,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Returns the ``path``, ``records`` and ``bytes`` of each file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` becomes the response, with null ids ranked lowest
    and ties broken by the larger url. Rows duplicated across all three columns produce identical records. Null html
    becomes an empty payload, the header for a null id or url is omitted, and other columns are ignored. Empty input
    writes no files. The dictionary is trained on at most ``sample_records`` records and ``sample_bytes`` of payload.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(target.path)
    root = target.path
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    captures = pages.select(
        col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    captures = captures.withColumn("digest", sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    sample = bounded_sample(captures, length("payload"), sample_records, sample_bytes)
    dictionary = train_dictionary(
        [_build_page_record(page, warc_date) for page in sample.to_pylist()]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            path = f"{root}/part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.zst"
            count, size = _write_file(
                path,
                chain([first_record], records),
                warc_date,
                dictionary,
                level,
                file_bytes,
            )
            yield pa.record_batch({"path": [path], "records": [count], "bytes": [size]})

    with_originals = _with_originals(captures, min_revisit_bytes)
    return store(
        with_originals.mapInArrow(
            write_partition, "path string, records long, bytes long"
        )
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the response and revisit records from the archives listed in the ``path`` column.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to_record`` and ``payload``, which is
    empty for revisits. Fails if a file is corrupt or truncated mid-record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for page in _read_pages(path):
                rows.append(page)
                buffered_bytes += len(page["payload"]) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    schema = "page_id long, url string, record_type string, record_id string, refers_to_record string, payload binary"
    return (
        files.select("path")
        .repartitionByRange(max(files.count(), 1), "path")
        .mapInArrow(read_partition, schema)
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, full payload size and SHA-1, ``record_type`` and ``refers_to``.

    For a revisit, the size, digest and referenced ``page_id`` come from the original response, and are null if
    that response is missing from ``records``.
    """
    metadata = [
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    response_id = coalesce("refers_to_record", "record_id").alias("holder")
    index = store(
        records.select("page_id", *metadata, "record_type", "record_id", response_id)
    )
    responses = index.filter("record_type = 'response'")
    lookup = responses.select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = index.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_lookup(revisits, lookup.distinct(), ["holder"], salt=["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id", "holder"
    )


def train_dictionary(records: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on ``records``, or return empty bytes if there are none."""
    if not records:
        return b""
    # The trainer holds out a test set and rejects too few samples, so repeat the records to reach the minimum.
    samples = records * -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` that each revisit refers to. Duplicates are aggregated map-side before the shuffle."""
    groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = groups.agg(
        F.max(struct("page_id", "url", "record_id")).alias("original"),
        F.count("*").alias("n"),
    )
    joined = join_lookup(
        captures,
        store(originals.filter("n > 1").drop("n")),
        ["digest"],
        salt=["record_id"],
    )
    return joined.withColumn(
        "original", when(col("original.record_id") != col("record_id"), col("original"))
    )


def _build_page_record(page: Mapping[str, Any], warc_date: str) -> bytes:
    original = page.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    if not original:
        return _build_record(
            headers, http_header % len(page["payload"]) + page["payload"]
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return _build_record(headers, http_header % len(page["payload"]))


def _build_info_record(path: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path).urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: casemill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _escape_url(url: str | None) -> str | None:
    """Percent-encode spaces and control characters, which would break a header."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _write_file(
    path: str,
    records: Iterable[bytes],
    warc_date: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
) -> tuple[int, int]:
    """Write records until the file reaches ``file_bytes``, and return the record count and file size.

    Writes to a temporary file and renames it on completion, so a failed task leaves no partial archive.
    """
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    ).compress
    fs, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    count = 0
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20) as out:
        size = (
            out.write(
                DICTIONARY_FRAME_MAGIC
                + len(dictionary).to_bytes(4, "little")
                + dictionary
            )
            if dictionary
            else 0
        )
        size += out.write(compress(_build_info_record(path, warc_date)))
        for record in records:
            count, size = count + 1, size + out.write(compress(record))
            if size >= file_bytes:
                break
    fs.move(temp_path, fs_path)
    return count, size


def _read_pages(path: str) -> Iterator[dict[str, Any]]:
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as source:
        for record in _read_frames(source, path):
            raw_header, _, body = record.partition(b"\r\n\r\n")
            fields = (
                line.partition(":") for line in raw_header.decode().split("\r\n")[1:]
            )
            headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
            if (
                not raw_header.startswith(b"WARC/")
                or len(body) != int(headers["content-length"]) + 4
            ):
                raise ValueError(f"A frame of {path} is not one whole WARC record")
            if headers["warc-type"] in ("response", "revisit"):
                yield {
                    "page_id": (
                        int(headers["page-id"]) if "page-id" in headers else None
                    ),
                    "url": headers.get("warc-target-uri"),
                    "record_type": headers["warc-type"],
                    "record_id": headers["warc-record-id"],
                    "refers_to_record": headers.get("warc-refers-to"),
                    "payload": body[:-4].partition(b"\r\n\r\n")[2],
                }


def _read_frames(source: BinaryIO, path: str) -> Iterator[bytes]:
    """Yield each decompressed frame, using the file's embedded dictionary if present."""
    buffer, dictionary = source.read(4), None
    if buffer == DICTIONARY_FRAME_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(
            source.read(int.from_bytes(source.read(4), "little"))
        )
        if not (buffer := source.read(1)):
            raise ValueError(f"{path} ends before its first record")
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while buffer := buffer or source.read(io.DEFAULT_BUFFER_SIZE):
        frame = decompressor.decompressobj(write_size=1 << 14)
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := source.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError(f"{path} ends inside a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)
