"""Discover and read landed documents without listing them on the driver.

Documents are partitioned by location and date, so the files for one date are spread across one folder
per location. The *manifest* indexes them all in one place::

    <landing folder>/manifest/date=<date>/part-*.parquet

Executors write the manifest and read the files it references. For unregistered dates, they list the folders.
"""

import math
from collections.abc import Collection, Iterator
from contextlib import suppress
from datetime import date
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.functions.times import parse_iso_date
from hindscore.operators.frames import create_empty_df
from hindscore.schemas import DATE, LONG, STRING, columns
from hindscore.session import NO_SUCCESS_MARKER_OPTIONS, materialize
from hindscore.sources.folder import Folder
from hindscore.sources.task_files import storage_for_tasks

MANIFEST = "manifest"
# Paths are relative to the landing folder and have a leading slash.
ENTRY_SCHEMA = columns(path=STRING, n_bytes=LONG, date=DATE)

BYTES_PER_TASK = 128 << 20
FILE_BATCH_SIZE = 64


class Manifest:
    """The manifest of a landing folder on ``file``, ``hdfs`` or ``s3a`` storage. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, landing_folder: str):
        self.spark = spark
        self._storage, self._base = storage_for_tasks(spark, landing_folder)
        self._folder = Folder(spark, f"{landing_folder}/{MANIFEST}")

    def dates(self) -> list[date]:
        """Return the dates registered in the manifest."""
        partitions = (name.partition("=") for name in self._folder.subfolders())
        return [
            date.fromisoformat(day) for column, _, day in partitions if column == "date"
        ]

    def record(self, entries_df: DataFrame) -> None:
        """Append entries to the manifest. Batch reads deduplicate files that are registered more than once."""
        writer = (
            entries_df.select(*ENTRY_SCHEMA.names)
            .hint("rebalance", "date")
            .write.options(**NO_SUCCESS_MARKER_OPTIONS)
        )
        writer.mode("append").partitionBy("date").parquet(self._folder.path)

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """List the files in storage as entries. One task finds the location folders, which are walked in parallel."""
        filesystem, base_path = self._storage, self._base
        prefixes = (
            ("~", "date=")
            if dates is None
            else ("~", *(f"date={day}" for day in dates))
        )

        def list_children(path: str) -> list[FileInfo]:
            return filesystem.get_file_info(FileSelector(base_path + path))

        def list_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            names = (
                child.base_name
                for _ in batches
                for child in list_children("")
                if not child.is_file
            )
            for paths in batched(
                (f"/{name}" for name in names if name.startswith("location=")), 10_000
            ):
                yield pa.record_batch({"path": list(paths)})

        def list_xml_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                folders = batch["path"].to_pylist()
                while folders:
                    folder = folders.pop()
                    children = {
                        f"{folder}/{child.base_name}": child
                        for child in list_children(folder)
                    }
                    folders += [
                        path
                        for path, info in children.items()
                        if not info.is_file and info.base_name.startswith(prefixes)
                    ]
                    if sizes := {
                        path: info.size
                        for path, info in children.items()
                        if info.is_file and path.endswith(".xml")
                    }:
                        yield pa.record_batch(
                            {"path": list(sizes), "n_bytes": list(sizes.values())}
                        )

        locations_df = self.spark.range(0, 1, numPartitions=1).mapInArrow(
            list_locations, "path string"
        )
        repartitioned_df = locations_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        day = parse_iso_date(F.regexp_extract("path", "/date=([^/]*)/", 1))
        return (
            repartitioned_df.mapInArrow(list_xml_files, "path string, n_bytes long")
            .withColumn("date", day)
            .dropna()
        )

    def files(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the ``path`` and ``content`` of the files for ``dates``, or of a full listing if it is None."""
        registered_dates = (
            set() if dates is None else set(self.dates()).intersection(dates)
        )
        entries_df = create_empty_df(self.spark, ENTRY_SCHEMA)
        if registered_dates:
            reader = self.spark.read.schema(ENTRY_SCHEMA).option(
                "basePath", self._folder.path
            )
            entries_df = reader.parquet(
                *(f"{self._folder.path}/date={day}" for day in registered_dates)
            )
        if dates is None or set(dates) - registered_dates:
            # Materialize the listing so that every pass of a job sees the same files.
            entries_df = entries_df.unionByName(
                materialize(
                    self.listing(
                        None if dates is None else set(dates) - registered_dates
                    )
                )
            )
        n_tasks = math.ceil(
            (entries_df.agg(F.sum("n_bytes")).first()[0] or 0) / BYTES_PER_TASK
        )
        paths_df = entries_df.select("path").repartition(
            max(n_tasks, self.spark.sparkContext.defaultParallelism), "path"
        )
        return self._with_content(paths_df.distinct())

    def arriving_files(self) -> DataFrame:
        """Stream the ``path`` and ``content`` of registered files. A re-registered file is emitted again."""
        paths_df = self.spark.readStream.schema("path string").parquet(
            self._folder.path, recursiveFileLookup=True
        )
        return self._with_content(
            paths_df.repartition(self.spark.sparkContext.defaultParallelism, "path")
        )

    def _with_content(self, paths_df: DataFrame) -> DataFrame:
        """Add each file's bytes as ``content``, null for missing files. No file is opened if the column is pruned."""
        filesystem, base_path = self._storage, self._base

        def read_file(path: str) -> bytes | None:
            with suppress(FileNotFoundError), filesystem.open_input_stream(
                base_path + path
            ) as stream:
                return stream.read()

        @F.arrow_udf("binary")
        def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for paths in batched(batch.to_pylist(), FILE_BATCH_SIZE):
                    yield pa.array(list(map(read_file, paths)), pa.binary())

        return paths_df.withColumn("content", read_content("path"))
