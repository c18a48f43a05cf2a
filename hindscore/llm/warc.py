"""Read and write web archives as ``.warc.zst`` files, on any file system that Spark is configured for."""

import logging
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hindscore.llm import warc_format
from hindscore.llm.joins import broadcast_if_small
from hindscore.llm.shards import (
    SHARD_BYTES,
    as_text,
    limit_arrow_batch_size,
    named,
    shards,
)
from hindscore.operators.frames import lookup_join
from hindscore.session import materialize
from hindscore.sources.folder import Folder
from hindscore.sources.task_files import path_in_storage, storage_for_tasks

log = logging.getLogger(__name__)

SUFFIX = ".warc.zst"
# Frames above this size, compressed or decompressed, are reported as errors so that no file can exhaust memory.
MAX_RECORD_BYTES = 512 << 20
# Archives above this size are streamed instead of being loaded fully into task memory.
MAX_WHOLE_BYTES = 64 << 20
DICTIONARY_BYTES = 32 << 10
# WARC 1.1 profile for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_HEADER = "Page-ID"

_FRAMES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")


def _open_content(content: pa.BinaryScalar) -> pa.NativeFile:
    return pa.BufferReader(content.as_buffer() if content.is_valid else b"")


def _open_file(storage: FileSystem, path: pa.StringScalar) -> pa.NativeFile:
    return storage.open_input_stream(path_in_storage(path.as_py()), compression=None)


def _decode(
    open_archive: Callable, max_record_bytes: int, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, source in (
        file
        for batch in files
        for file in zip(batch["path"].to_pylist(), batch["source"])
    ):
        with open_archive(source) as stream:
            for record in warc_format.read_records(stream, max_record_bytes):
                rows.append((path, *record))
                buffered_bytes += len(record[3] or b"") + 1024
                if buffered_bytes >= SHARD_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _FRAMES_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _FRAMES_SCHEMA)


def _read_records(
    files: DataFrame, source: str, open_archive: Callable, max_record_bytes: int
) -> DataFrame:
    """Open each value of the ``source`` column with ``open_archive`` and decode its records."""
    sources = limit_arrow_batch_size(
        files.select("path", F.col(source).alias("source"))
    )
    frames = sources.mapInArrow(
        partial(_decode, open_archive, max_record_bytes),
        from_arrow_schema(_FRAMES_SCHEMA),
    )
    headers = F.col("headers")
    return frames.select(
        "file",
        "offset",
        "length",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-date"].try_cast("timestamp").alias("date"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-payload-digest"].alias("payload_digest"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "error",
    )


def decode_archives(
    files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Decode a DataFrame of archives (``path``, ``content``) into one row per record.

    Each row has the ``file``, the frame's ``offset`` and ``length``, the main headers as columns, all
    ``headers`` keyed by lowercase name, and the ``payload``. A truncated or corrupt frame, or one with an
    invalid version, header, length or digest, produces a row with only its location and an ``error``.
    Other records are unaffected. Null or empty content produces no records, files are not deduplicated,
    and extra columns are ignored. Tasks emit records in small batches as they are decoded.
    """
    return _read_records(files, "content", _open_content, max_record_bytes)


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_whole_bytes: int = MAX_WHOLE_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` in parallel. See ``decode_archives`` for the output schema.

    Spark loads files of up to ``max_whole_bytes`` into memory. Tasks stream larger files directly, with no
    size limit. If only Spark can access the storage, a warning is logged and large files are loaded into
    memory too, subject to Spark's limit of 2 GB per file. Both methods return the same records.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") <= max_whole_bytes)
    large_files = files.where(F.col("length") > max_whole_bytes)
    if large_files.isEmpty():
        return decode_archives(files, max_record_bytes)
    try:
        storage, _ = storage_for_tasks(spark, path)
    except (ValueError, OSError) as error:
        log.warning("large archives are read whole: %s", error)
        return decode_archives(files, max_record_bytes)
    streamed = _read_records(
        large_files, "path", partial(_open_file, storage), max_record_bytes
    )
    return decode_archives(small_files, max_record_bytes).union(streamed)


def page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Revisits are resolved to the payload size and page id of the referenced response, or to nulls if it is
    not in ``records``. An invalid record raises an error to avoid silently dropping its page.
    """
    failure = F.raise_error(
        F.format_string("%s at byte %d of %s", "error", "offset", "file")
    )
    pages = materialize(
        records.select(
            F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            F.when(F.isnull("error"), F.col("record_type"))
            .otherwise(failure)
            .alias("record_type"),
            F.expr("if(record_type = 'revisit', refers_to, record_id)").alias(
                "original"
            ),
        )
    )
    responses, revisits = (
        pages.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.groupBy("original").agg(
        F.min("payload_bytes"), F.min("page_id")
    )
    originals = originals.toDF("original", "payload_bytes", "refers_to")
    resolved = lookup_join(
        revisits.drop("payload_bytes"), originals, ["original"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("original")


def _serialize_record(date: str, page: dict) -> bytes:
    is_revisit = page["refers_to"] is not None
    payload = page["payload"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URI_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Payload-Digest": warc_format.compute_digest(payload),
        PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.serialize_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, or return ``None`` if there are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _encode(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's archive in chunks, training the compression dictionary on the first shard."""
    compressor = None
    for shard in shards(batches, "payload"):
        records = [_serialize_record(date, page) for page in shard.to_pylist()]
        frames = []
        if compressor is None:
            dictionary = _train_dictionary(records)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            frames = (
                [warc_format.build_dictionary_frame(dictionary)] if dictionary else []
            )
        yield pa.record_batch(
            {"piece": [b"".join([*frames, *map(compressor.compress, records)])]}
        )


def _record_id(date: str, page_id: str) -> Column:
    """Build a deterministic record id in UUID format that is stable across task retries."""
    hex_digest = F.md5(F.concat_ws(" ", F.lit(date), page_id, F.hex("digest")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to the new directory ``path``, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer
    id is written as a response and the rest as revisits. Duplicates are found by grouping digests, not payloads.

    Null HTML is written as an empty payload. HTML is never truncated, although ``read_archives``
    rejects records larger than ``MAX_RECORD_BYTES``. A null URL is written as
    ``about:blank``. Pages with a null id are always responses, and duplicate rows are all written.
    Extra columns are ignored, and empty input produces no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(as_text(html_col), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        named(id_col).cast("long"), as_text(url_col), payload, F.unhex(F.sha1(payload))
    )
    hashed_pages = hashed_pages.toDF("id", "url", "payload", "digest")
    digests = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "id", "digest"
        )
    )
    first_ids = digests.groupBy("digest").agg(F.min("id").alias("first_id"))
    revisits = materialize(
        lookup_join(digests, first_ids, ["digest"]).where("id > first_id").distinct()
    )
    refers_to = F.when(F.isnotnull("first_id"), _record_id(date, "first_id"))
    records = hashed_pages.join(
        broadcast_if_small(revisits), ["id", "digest"], "left"
    ).select(
        "id",
        "url",
        "payload",
        _record_id(date, "id").alias("record_id"),
        refers_to.alias("refers_to"),
    )
    # Spark's text writer copies bytes unchanged and commits each task once. The line separator
    # after each chunk is an empty skippable frame, which all Zstandard readers ignore.
    chunks = limit_arrow_batch_size(records).mapInArrow(
        partial(_encode, date), "piece binary"
    )
    chunks.selectExpr("string(piece)").write.text(
        path, "none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    Folder(pages.sparkSession, path).change_suffix(".txt", SUFFIX)
