"""Test reading and writing WARC archives. All records here are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
import zstandard

from hindscore.llm import queries, warc, warc_format
from hindscore.llm.warc import (
    decode_archives,
    page_index,
    read_archives,
    write_archives,
)
from tests.llm.corpus import (
    create_df,
    edge_case_texts,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
FILE_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
    b"warc-target-uri: http://example.com/\r\nNote: folded\r\n\tline\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
VALID_COMPRESSED_RECORD = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def read_record_errors(archive: bytes, max_bytes: int = 10**6) -> list:
    return [
        record[-1]
        for record in warc_format.read_records(io.BytesIO(archive), max_bytes)
    ]


def expected_index(rows, min_revisit_bytes=0):
    first_id_by_payload, index = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = (
            page_id not in (first_id, None) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        index.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", first_id) if is_revisit else ("response", None)),
            )
        )
    return index


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (b"WARC/1.0", b"WARC/9.9", "bad_version"),
        (b"Note:", b"Note", "bad_header"),
        (b"Note:", b"Content-Length:", "bad_header"),
        (b"warc-target-uri", b"other", "missing_header"),
        (b"2024-01-02T", b"yesterday ", "bad_date"),
        (b"Length: 5", b"Length: 4", "bad_length"),
        (b"Length: 5", b"Length: -4", "bad_length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "bad_length"),
        (b"Note:", b"WARC-Block-Digest: sha1:AAAA\r\nNote:", "bad_block_digest"),
        (b"Note:", b"WARC-Payload-Digest: md5:00\r\nNote:", "bad_payload_digest"),
        (
            b"Note:",
            b"WARC-Payload-Digest: md5:"
            + hashlib.md5(b"hello").hexdigest().encode()
            + b"\r\nNote:",
            None,
        ),
    ],
)
def test_reports_invalid_record_without_affecting_adjacent_records(old, new, reason):
    assert read_record_errors(
        VALID_COMPRESSED_RECORD
        + zstandard.compress(RECORD.replace(old, new))
        + VALID_COMPRESSED_RECORD
    ) == [None, reason, None]


@pytest.mark.parametrize("read_bytes", [1, 3, 100, warc_format.READ_BYTES])
def test_reader_recovers_after_corrupt_frames(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    corrupt_frame = VALID_COMPRESSED_RECORD[:-1] + bytes(
        [VALID_COMPRESSED_RECORD[-1] ^ 1]
    )
    archive = (
        b"junk"
        + VALID_COMPRESSED_RECORD
        + corrupt_frame
        + warc_format.EMPTY_FRAME
        + VALID_COMPRESSED_RECORD
    )
    assert read_record_errors(archive) == ["not_a_frame", None, "corrupt_frame", None]
    assert read_record_errors(
        zstandard.compress(bytes(10**7)) + VALID_COMPRESSED_RECORD
    ) == ["record_too_large", None]
    for size in range(4, len(VALID_COMPRESSED_RECORD)):
        assert read_record_errors(
            VALID_COMPRESSED_RECORD + VALID_COMPRESSED_RECORD[:size]
        ) == [None, "truncated_frame"]
        assert read_record_errors(
            VALID_COMPRESSED_RECORD[:size]
            + VALID_COMPRESSED_RECORD
            + VALID_COMPRESSED_RECORD
        )[1:] == [None, None]


def test_memory_stays_bounded_for_large_corrupt_archive(monkeypatch):
    monkeypatch.setattr(warc_format, "READ_BYTES", 10_000)
    oversized_frame = warc_format.SKIPPABLE_MAGICS[1] + b"\xff" * 4
    archive = (
        VALID_COMPRESSED_RECORD * 500
        + oversized_frame
        + bytes(20 * 10**6)
        + VALID_COMPRESSED_RECORD
    )
    tracemalloc.start()
    errors = read_record_errors(archive)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert errors == [None] * 500 + ["record_too_large", None]
    assert peak_bytes < 10**6


def test_streaming_and_whole_file_reads_return_same_records(
    spark, tmp_path, monkeypatch, caplog
):
    archive_dir = tmp_path / "odd name é%20#"
    archive_dir.mkdir()
    for name, content in {
        "empty": b"",
        "small": VALID_COMPRESSED_RECORD,
        "large": VALID_COMPRESSED_RECORD
        + b"junk"
        + VALID_COMPRESSED_RECORD * 50
        + VALID_COMPRESSED_RECORD[:9],
    }.items():
        (archive_dir / f"{name}.warc.zst").write_bytes(content)

    def collect_records(**options):
        return collect_sorted_tuples(
            read_archives(spark, str(tmp_path), **options),
            "file",
            "offset",
            "length",
            "payload",
            "error",
        )

    def raise_unknown_scheme(*_):
        raise ValueError("an unknown scheme")

    expected = collect_records()
    assert (
        len(expected) == 54
        and collect_records(max_whole_bytes=len(VALID_COMPRESSED_RECORD)) == expected
    )
    assert "read whole" not in caplog.text
    monkeypatch.setattr(warc, "storage_for_tasks", raise_unknown_scheme)
    assert (
        collect_records(max_whole_bytes=len(VALID_COMPRESSED_RECORD)) == expected
        and "read whole" in caplog.text
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_compressed_and_uncompressed_dictionaries(pack):
    rng = random.Random(0)
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(rng, 30).encode() for _ in range(200)]
    )
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    dictionary_bytes = pack(dictionary.as_bytes())
    frames = encoder.compress(RECORD) * 2
    archive = (
        b"\x5d\x2a\x4d\x18"
        + len(dictionary_bytes).to_bytes(4, "little")
        + dictionary_bytes
        + frames
    )
    first, second = warc_format.read_records(io.BytesIO(archive), 10**6)
    assert first[0] == 8 + len(dictionary_bytes) and second[0] + second[1] == len(
        archive
    )
    assert first[2]["note"] == "folded line" and first[3:] == second[3:] == (
        b"hello",
        None,
    )
    assert read_record_errors(frames) == ["corrupt_frame"] * 2


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_preserves_pages(spark, tmp_path, min_revisit_bytes):
    rng = random.Random(0)
    path = tmp_path / "archives"
    html_bodies = (
        edge_case_texts() * 2
        + ["\r\n\r\nWARC/1.1\r\n\r\n"]
        + [generate_text(rng, 200) for _ in range(150)]
        + ["hot"] * 100
    )
    rows = [
        (n, [None, "http://example.com/a b\r\nX: y"][n % 2], html)
        for n, html in enumerate(html_bodies)
    ]
    rows = [rows[0], *rows, rows[-1], (None, None, "hot")]
    write_archives(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)),
        str(path),
        min_revisit_bytes=min_revisit_bytes,
    )
    records = read_archives(spark, str(path))
    assert collect_sorted_tuples(page_index(records)) == expected_index(
        rows, min_revisit_bytes
    )
    assert {row[0] for row in collect_sorted_tuples(records, "payload")} == {
        (html or "").encode() for html in html_bodies
    }
    assert {row[0] for row in collect_sorted_tuples(records, "url")} == {
        "about:blank",
        "http://example.com/a%20b%0D%0AX:%20y",
    }

    # Given the dictionary, any Zstandard decoder can read each file as a regular stream.
    n_records = 0
    for archive in (file.read_bytes() for file in path.glob("*.warc.zst")):
        assert archive[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.decompress(
            archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        )
        decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
        n_records += (
            decoder.stream_reader(io.BytesIO(archive), read_across_frames=True)
            .read()
            .count(b"WARC-Type")
        )
    assert n_records == len(rows)


def test_empty_input_returns_no_records_and_indexing_corrupt_archive_raises(
    spark, tmp_path
):
    write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert page_index(read_archives(spark, str(tmp_path / "none"))).count() == 0
    records = decode_archives(
        with_conflicting_columns(
            create_df(
                spark,
                [(None, None), ("empty", b""), ("cut", VALID_COMPRESSED_RECORD[:20])],
                FILE_SCHEMA,
            )
        )
    )
    assert collect_sorted_tuples(records, "file", "offset", "length", "error") == [
        ("cut", 0, 20, "truncated_frame")
    ]
    with pytest.raises(Exception, match="truncated_frame at byte 0 of cut"):
        page_index(records)


def test_archived_sample_pages_match_expected_index(spark, sample):
    rows = sorted(read_table_rows(sample, "pages", "page_id", "url", "html"))
    assert collect_sorted_tuples(
        queries.archived_pages(spark, sample)
    ) == expected_index(rows)
