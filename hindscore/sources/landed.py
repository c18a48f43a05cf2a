"""Read downloaded files from a landing folder into the jobs' input tables.

Request parameters are encoded in each file's path, because its content may be an error page or
just a header. Each file is read in full by a single task.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from datetime import UTC, date, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore import schemas
from hindscore.config import HTTP_OK
from hindscore.functions.times import (
    is_in_dates,
    parse_iso_date,
    utc_date,
    utc_wall_clock,
)
from hindscore.operators.frames import count_by, create_empty_df
from hindscore.operators.ordering import with_position
from hindscore.operators.vendor_csv import morning_capture_date
from hindscore.session import cached
from hindscore.sources.folder import Folder
from hindscore.sources.manifest import ENTRY_SCHEMA, Manifest
from hindscore.sources.task_files import storage_for_tasks, tasks_can_open

# Long percent-encoded names are split across nested folders to stay within file system name limits.
NAME_SEGMENT_LENGTH = 200
NAME_CONTINUATION = "/~"

DOCUMENT_PATH_PATTERN = r"/location=([^/]*(?:/~[^/]*)*)/date=([0-9-]{10})/snapshot_([0-9]{2})([0-9]{2})([0-9]{2})Z\.xml\z"

# Subfolders of a data folder that contain ground truth and scores rather than snapshots.
OTHER_TABLE_FOLDERS = ("asos", "scores")


def _read_binary_files(
    spark: SparkSession, folder: str | list[str], pattern: str, as_stream: bool = False
) -> DataFrame:
    reader = spark.readStream if as_stream else spark.read
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(
        folder, "binaryFile", schema, pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _path_part(index_from_end: int) -> Column:
    return F.split_part(F.col("path"), F.lit("/"), F.lit(-index_from_end))


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV as strings, numbering rows in file order. Columns match by name; missing ones are null."""
    raw_df = spark.read.csv(path, header=True, escape='"')
    fields = [
        (F.col(name) if name in raw_df.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in schemas.ZONES.names[1:]
    ]
    with_offsets_df = raw_df.select(
        *fields,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    numbered_df = with_position(with_offsets_df, "block", "row").withColumnRenamed(
        "position", "line_no"
    )
    return numbered_df.select(*schemas.ZONES.names)


def land_documents(documents: DataFrame, folder: str) -> int:
    """Write each distinct, successfully fetched document to its own file and return the file count.

    Paths are ``location=<percent-encoded name>/date=<UTC date>/snapshot_<HHmmss>Z.xml``. Executors
    write each file to a temporary path and then rename it, so task retries are idempotent.
    The files are then registered in the manifest. For a date new to the manifest, existing files are included.
    """
    filesystem, base_path = storage_for_tasks(documents.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                parent = base_path + path.rpartition("/")[0]
                filesystem.create_dir(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, base_path + path)
            yield batch.drop_columns("content")

    encoded_name = F.regexp_replace(
        F.url_encode("location_name"),
        f"(.{{{NAME_SEGMENT_LENGTH}}})(?=.)",
        "$1" + NAME_CONTINUATION,
    )
    timestamp_str = utc_wall_clock("snapshot_ts_utc").cast("string")
    day = F.substring(timestamp_str, 1, 10)
    time = F.replace(F.substring(timestamp_str, 12, 8), F.lit(":"))
    files_df = (
        documents.filter((F.col("http_status") == HTTP_OK) & (F.col("xml") != ""))
        .dropDuplicates(schemas.SNAPSHOT_KEY)
        .select(
            F.format_string(
                "/location=%s/date=%s/snapshot_%sZ.xml", encoded_name, day, time
            ).alias("path"),
            F.octet_length("xml").cast("long").alias("n_bytes"),
            utc_date("snapshot_ts_utc").alias("date"),
            F.col("xml").cast("binary").alias("content"),
        )
    )
    manifest = Manifest(documents.sparkSession, folder)
    with cached(files_df.mapInArrow(write_files, ENTRY_SCHEMA)) as written_df:
        counts_by_date = count_by(written_df, "date")
        registered_dates = manifest.dates()
        entries_df = written_df.filter(is_in_dates("date", registered_dates))
        if new_dates := counts_by_date.keys() - registered_dates:
            entries_df = entries_df.unionByName(manifest.listing(new_dates))
        manifest.record(entries_df)
    return sum(counts_by_date.values())


def register_documents(
    spark: SparkSession, folder: str, dates: Collection[date] | None = None
) -> None:
    """List the documents for ``dates`` (all by default) on the executors and register them in the manifest.

    Use this for files landed by another program. Rerun it whenever that program adds files to a registered date.
    """
    manifest = Manifest(spark, folder)
    manifest.record(manifest.listing(dates))


def _build_date_globs(
    spark: SparkSession, folder: str, dates: Collection[date]
) -> list[str]:
    """Build glob patterns for the given date folders, one per nesting depth of split location names."""
    root = Folder(spark, folder)
    location_glob = "location=*"
    patterns = []
    while dates and root.has_match(location_glob):
        patterns.append(f"{location_glob}/date={{{','.join(map(str, sorted(dates)))}}}")
        location_glob += f"{NAME_CONTINUATION}*"
    return [f"{root.path}/{pattern}" for pattern in patterns if root.has_match(pattern)]


def _files_to_documents(files_df: DataFrame) -> DataFrame:
    def extract_group(index: int) -> Column:
        return F.regexp_extract("path", DOCUMENT_PATH_PATTERN, index)

    timestamp_str = F.format_string(
        "%sT%s:%s:%sZ", *(extract_group(index) for index in range(2, 6))
    )
    return files_df.select(
        F.try_url_decode(F.replace(extract_group(1), F.lit(NAME_CONTINUATION))).alias(
            "location_name"
        ),
        timestamp_str.try_cast("timestamp").alias("snapshot_ts_utc"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").cast("string").alias("xml"),
    ).dropna(subset=schemas.SNAPSHOT_KEY)


def read_documents(
    spark: SparkSession,
    folder: str,
    dates: Collection[date] | None = None,
    as_stream: bool = False,
) -> DataFrame:
    """Read XML files in the ``land_documents`` layout as a batch or streaming DataFrame of forecast documents.

    For batch reads, ``dates`` selects the snapshot dates. File paths come from the manifest; executors list the
    folders for unregistered dates, or for all dates if ``dates`` is None. Spark's driver-side listing is used only
    for storage that tasks cannot access and for streams; ``stream_registered_documents`` avoids it for streams.
    """
    if dates is not None and as_stream:
        raise ValueError("a stream of documents follows all dates")
    if not as_stream and tasks_can_open(spark, folder):
        return _files_to_documents(Manifest(spark, folder).files(dates))
    paths = folder if dates is None else _build_date_globs(spark, folder, dates)
    if not paths:
        return create_empty_df(spark, schemas.FORECAST_DOCUMENTS)
    return _files_to_documents(_read_binary_files(spark, paths, "*.xml", as_stream))


def stream_registered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the documents registered in a landing folder's manifest. Only the manifest folder is listed."""
    return _files_to_documents(Manifest(spark, folder).arriving_files())


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read archive responses stored at ``<icao>/<yyyy-MM-dd>*.csv`` as station files.

    A file's modification time is used as its fetch time. Filtering on ``obs_date`` prunes
    files for other dates without opening them.
    """
    return (
        _read_binary_files(spark, folder, "*.csv")
        .select(
            F.xxhash64("path").alias("fetch_id"),
            _path_part(2).alias("icao"),
            parse_iso_date(F.substring("_metadata.file_name", 1, 10)).alias("obs_date"),
            F.col("modificationTime").alias("fetched_ts"),
            F.lit(HTTP_OK).alias("http_status"),
            F.col("content").cast("string").alias("body"),
        )
        .filter(F.isnotnull("obs_date"))
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read each export at ``<feed id>/*.csv`` as one sighting row, with ``seen_ts`` set to the current time."""
    return (
        _read_binary_files(spark, folder, "*.csv")
        .select(
            F.xxhash64("path", "modificationTime").alias("sighting_id"),
            _path_part(2).try_cast("bigint").alias("feed_id"),
            "path",
            F.lit(datetime.now(UTC)).alias("seen_ts"),
            F.col("modificationTime").alias("modified_ts"),
            "length",
            "content",
        )
        .filter(F.isnotnull("feed_id"))
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read morning captures archived as ``<feed id>/<yyyy-MM-dd>.csv``. Files with other names are ignored."""
    return (
        _read_binary_files(spark, folder, "????-??-??.csv")
        .select(
            _path_part(2).try_cast("bigint").alias("feed_id"),
            morning_capture_date(_path_part(1)).alias("capture_date"),
            _path_part(1).alias("file_name"),
            F.col("length").alias("n_bytes"),
            F.sha2("content", 256).alias("sha256"),
            "content",
        )
        .dropna(subset=schemas.CAPTURE_KEY)
    )


def read_history_folder(
    spark: SparkSession, folder: str, leave_out: Sequence[str] = OTHER_TABLE_FOLDERS
) -> DataFrame:
    """Read all snapshot files under a data folder into one history DataFrame, even if their schemas differ.

    Columns match by name; missing ones are null. Files in the ``leave_out`` subfolders are
    pruned from the listing and never opened.
    """
    df = spark.read.schema(schemas.FORECAST_HOURLY).parquet(
        folder, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    root = urlsplit(Folder(spark, folder).uri).path
    file_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    for name in leave_out:
        df = df.filter(~file_path.startswith(f"{root}/{quote(name)}/"))
    return df.select(*schemas.FORECAST_HOURLY.names)
