"""Date-partitioned Parquet tables with atomic commits.

Overwriting a partition in place deletes its files before the new ones are moved in, so a crash in
between loses the partition. Instead, every write goes to a new folder::

    <store>/write=<id>/<date column>=<date>/part-*.parquet
    <store>/_versions/<number>.json

and becomes visible once a small version file lists its folders. A write may replace only some key
buckets of a date; the version file then masks those buckets in the date's older folders. Files are
immutable, so a DataFrame keeps reading the version it started with, even when Spark recomputes
it after losing an executor. A store supports one writer at a time.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hindscore.functions.times import is_in_dates, is_timestamp_on_dates, utc_date
from hindscore.operators.frames import (
    collect_distinct_dates,
    create_empty_df,
    deduplicate_sorted,
)
from hindscore.schemas import INT, extend_schema
from hindscore.session import NO_SUCCESS_MARKER_OPTIONS, cached
from hindscore.sources.buckets import (
    ALL_BUCKETS_MASK,
    BUCKET_COLUMN,
    Scope,
    in_buckets,
    repartition_with_salt,
    rebalance_for_write,
    scope_of,
    build_bucket_filter,
    with_bucket,
)
from hindscore.sources.folder import Folder, VersionLog

# Above this limit, the smaller half of a date's folders is compacted so that streaming writes do not slow reads.
MAX_FOLDERS_PER_DATE = 16
ADOPTED = "adopted"
# Thresholds for skipping the write shuffle: minimum average rows per file, and maximum rows sorted by one task.
MIN_FILE_ROWS, MAX_TASK_ROWS = 50_000, 6_000_000
# Scans skip whole row groups and pages, so these sizes set the minimum amount read for a bucket.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.block.row.count.limit": 1 << 20,
    "parquet.page.row.count.limit": 2048,
}


@dataclass(frozen=True)
class Layout:
    """The schema, partitioning and sort order of a store.

    ``key`` is the upsert key within a date partition. Its first column determines a row's bucket, and files
    are sorted by bucket and key. ``dated_by`` is the timestamp column whose UTC date populates ``date_column``;
    if unset, the input must already contain ``date_column``.
    """

    schema: StructType
    date_column: str
    key: tuple[str, ...]
    dated_by: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the store's schema."""
        if self.dated_by:
            df = df.withColumn(self.date_column, utc_date(self.dated_by))
        return df.selectExpr(
            *(
                f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
                for column in self.schema
            )
        )

    def on(self, dates: Collection[date]) -> Column:
        """Build a filter for ``dates`` that also allows data skipping on tables not partitioned by date."""
        if self.dated_by:
            return is_timestamp_on_dates(self.dated_by, dates)
        return is_in_dates(self.date_column, dates)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. A store commits each batch exactly once, even if it is replayed.

    Batch numbers restart with each new checkpoint, so they are only meaningful together with ``checkpoint_id``.
    """

    stream: str
    number: int
    checkpoint_id: str = ""


@dataclass(frozen=True)
class WriteResult:
    """The date partitions produced by a write, and its rows as read back from storage."""

    dates: list[date]
    rows: DataFrame


@dataclass
class Version:
    """Store metadata: the writes for each date, visibility of writes and the adopted table, and stream progress."""

    writes: dict[str, list[str]] = field(default_factory=dict)
    visible: dict[str, dict[str, int]] = field(default_factory=dict)
    replaced_dates: list[str] = field(default_factory=list)
    replaced_all: bool = False
    batches: dict[str, int] = field(default_factory=dict)
    checkpoints: dict[str, str] = field(default_factory=dict)

    def buckets(self, day: str, name: str) -> int:
        return self.visible.get(day, {}).get(name, ALL_BUCKETS_MASK)

    def show(self, day: str, name: str, bucket_mask: int) -> None:
        """Set which buckets of a write are visible for a date. An empty mask removes the write from that date."""
        write_ids = [
            write_id for write_id in self.writes.pop(day, []) if write_id != name
        ]
        partial_masks = {
            write_id: mask
            for write_id, mask in self.visible.pop(day, {}).items()
            if write_id != name
        }
        if 0 < bucket_mask < ALL_BUCKETS_MASK:
            partial_masks[name] = bucket_mask
        if name != ADOPTED and bucket_mask:
            write_ids.append(name)
        if name == ADOPTED and not bucket_mask:
            self.replaced_dates = sorted({day, *self.replaced_dates})
        self.writes.update({day: write_ids} if write_ids else {})
        self.visible.update({day: partial_masks} if partial_masks else {})


class DatePartitionedStore:
    """A versioned, date-partitioned table at ``path``.

    ``adopted`` is an existing table that provides the store's initial data. It is read in place and never
    modified; replaced rows are filtered out on read. Writes shuffle their input unless it comes from
    ``repartition_with_salt``, ``in_place`` or ``compacted`` and still has its bucket column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        adopted: DataFrame | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        self.versions = VersionLog(spark, path)
        self._adopted = adopted

    def read(self, dates: Collection[date] | Scope | None = None) -> DataFrame:
        """Read the current version, optionally filtered by dates or a scope. A missing store reads as empty."""
        _, version = self._current()
        days = sorted(
            version.writes if dates is None else {day.isoformat() for day in dates}
        )
        partitions = [
            (day, write_id) for day in days for write_id in version.writes.get(day, ())
        ]
        df = self._adopted_rows(version, dates)
        scope = dates if isinstance(dates, Mapping) else None
        if df is None:
            df = self._scan(partitions, version, scope)
        elif partitions:
            df = self._scan(partitions, version, scope).unionByName(df)
        if not scope or all(mask == ALL_BUCKETS_MASK for mask in scope.values()):
            return df
        return df.filter(in_buckets(self.layout.key[0], scope, self.layout.date_column))

    def dates(self, candidates: Collection[date] | None = None) -> list[date]:
        """Return the sorted dates that contain data, optionally restricted to ``candidates``."""
        _, version = self._current()
        stored_dates = {date.fromisoformat(day) for day in version.writes}
        adopted_df = self._adopted_rows(version, candidates)
        if adopted_df is not None:
            stored_dates.update(
                collect_distinct_dates(adopted_df, self.layout.date_column)
            )
        return sorted(
            stored_dates
            if candidates is None
            else stored_dates.intersection(candidates)
        )

    def scope_of(self, df: DataFrame) -> Scope:
        """Return the buckets that ``df`` touches for each date."""
        layout = self.layout
        return scope_of(
            df,
            utc_date(layout.dated_by) if layout.dated_by else layout.date_column,
            layout.key[0],
        )

    def check_checkpoint(self, batch: MicroBatch) -> None:
        """Raise a ``ValueError`` if the batch's stream has written here under another checkpoint."""
        if (
            self._current()[1].checkpoints.get(batch.stream, batch.checkpoint_id)
            != batch.checkpoint_id
        ):
            raise ValueError(
                f"{self.folder.path} was filled by the stream '{batch.stream}' under another checkpoint, so input "
                "could be lost or counted twice; restore that checkpoint, or replay into a new warehouse"
            )

    def in_place(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` to be written without a shuffle if it is already sufficiently clustered by date.

        The check costs an extra pass over the date column, so use it for data read directly from files.
        """
        conformed_df = self.layout.conform(df)
        task_dates_df = conformed_df.select(
            F.spark_partition_id().alias("task"), self.layout.date_column
        )
        task_stats_df = task_dates_df.groupBy("task").agg(
            F.count_distinct(self.layout.date_column), F.count("*")
        )
        totals_df = task_stats_df.toDF("task", "files", "rows").agg(
            F.sum("files"), F.sum("rows"), F.max("rows")
        )
        n_files, n_rows, max_task_rows = totals_df.first()
        can_skip_shuffle = (
            n_rows
            and n_rows >= MIN_FILE_ROWS * n_files
            and max_task_rows <= MAX_TASK_ROWS
        )
        return with_bucket(conformed_df, self.layout.key[0]) if can_skip_shuffle else df

    def compacted(self, df: DataFrame) -> DataFrame:
        """Deduplicate and range-partition ``df`` so each file covers its own bucket range. Costs a sampling pass.

        Both steps share one shuffle and one sort. Rows differing only in the last key column stay in one partition.
        """
        layout = self.layout
        *range_columns, last_key = layout.date_column, BUCKET_COLUMN, *layout.key
        return deduplicate_sorted(
            with_bucket(layout.conform(df), layout.key[0]).repartitionByRange(
                *range_columns
            ),
            range_columns,
            last_key,
        )

    def append(self, df: DataFrame, *, batch: MicroBatch | None = None) -> WriteResult:
        """Append ``df`` to the store."""
        return self._change(df, {}, batch)

    def replace_dates(
        self, df: DataFrame, *, also_clear: Collection[date] = ()
    ) -> WriteResult:
        """Overwrite the date partitions in ``df``, plus those in ``also_clear`` even if ``df`` has no rows for them."""
        return self._change(
            df, dict.fromkeys(also_clear, ALL_BUCKETS_MASK), whole_dates=True
        )

    def replace_scope(
        self, df: DataFrame, scope: Scope, *, batch: MicroBatch | None = None
    ) -> WriteResult:
        """Overwrite only the buckets in ``scope`` with ``df``, whose rows must all fall within that scope."""
        return (
            self._change(df, scope, batch) if scope else WriteResult([], self._scan([]))
        )

    def replace_all(self, df: DataFrame) -> WriteResult:
        """Overwrite the entire store with ``df``."""
        version_number, previous = self._current()
        version = Version(
            replaced_all=True,
            batches=previous.batches,
            checkpoints=previous.checkpoints,
        )
        write_id, dates = self._write(df)
        for day in dates:
            version.show(day.isoformat(), write_id, ALL_BUCKETS_MASK)
        self.versions.publish(version_number, asdict(version))
        return WriteResult(
            dates, self._scan((day.isoformat(), write_id) for day in dates)
        )

    def upsert(
        self, df: DataFrame, target_scope: Collection[date] | Scope | None = None
    ) -> list[date]:
        """Upsert ``df`` by date and key, and return the affected dates.

        Only the buckets that ``df`` touches are rewritten. Callers can save a pass by supplying that scope,
        or whole dates, as ``target_scope``; rows for other dates are then ignored.
        """
        df = self.layout.conform(df)
        if target_scope is None:
            with cached(df):
                return self.upsert(df, self.scope_of(df))
        scope = (
            target_scope
            if isinstance(target_scope, Mapping)
            else dict.fromkeys(target_scope, ALL_BUCKETS_MASK)
        )
        self.replace_scope(self.merged(df, scope), scope)
        return sorted(target_scope)

    def merged(self, df: DataFrame, scope: Scope) -> DataFrame:
        """Return the rows of ``scope`` as they would be after upserting ``df``, which must match the store's schema.

        The result is repartitioned with a salt, and ``is_new`` flags the rows from ``df``.
        """
        layout, is_new = self.layout, F.col("is_new")
        existing_df = self.read(scope)
        updates_df = df.filter(layout.on(scope))
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        salted_df, window_keys = repartition_with_salt(
            combined_df, layout.date_column, layout.key, len(scope)
        )
        return salted_df.withColumn(
            "stays", is_new == F.max(is_new).over(Window.partitionBy(*window_keys))
        ).filter("stays")

    def drop_hidden_rows(self) -> list[date]:
        """Rewrite partially overwritten date partitions so that their old folders are no longer referenced."""
        dates = [date.fromisoformat(day) for day in self._current()[1].visible]
        if dates:
            self.replace_scope(
                self.in_place(self.read(dates)), dict.fromkeys(dates, ALL_BUCKETS_MASK)
            )
        return sorted(dates)

    def folders_on_disk(self) -> dict[str, tuple[str, str]]:
        """Map each data folder's relative path to its date and write ID, including unreferenced folders."""
        return {
            f"{write_folder}/{child}": (
                child.partition("=")[2],
                write_folder.removeprefix("write="),
            )
            for write_folder in self.folder.unique_subfolders("write=")
            for child in self.folder.subfolders(write_folder)
            if child.startswith(f"{self.layout.date_column}=")
        }

    def rows_on_disk(self) -> DataFrame:
        """Read all of the store's own data files, including unreferenced ones."""
        return self._scan(self.folders_on_disk().values())

    def _current(self) -> tuple[int, Version]:
        version_number, content = self.versions.latest()
        return version_number, Version(**content)

    def _change(
        self,
        df: DataFrame,
        scope: Scope,
        batch: MicroBatch | None = None,
        whole_dates=False,
    ) -> WriteResult:
        """Write ``df`` and mask the existing rows in ``scope`` in a single commit."""
        version_number, version = self._current()
        if batch:
            self.check_checkpoint(batch)
            if batch.number <= version.batches.get(batch.stream, -1):
                return WriteResult([], self._scan([]))
        write_id, dates = self._write(df)
        scope = {
            **scope,
            **dict.fromkeys(dates if whole_dates else [], ALL_BUCKETS_MASK),
        }
        if dates or scope:
            for day, mask in ((day.isoformat(), mask) for day, mask in scope.items()):
                adopted_ids = (
                    [ADOPTED]
                    if self._adopted is not None and day not in version.replaced_dates
                    else []
                )
                for existing_id in [*version.writes.get(day, ()), *adopted_ids]:
                    version.show(
                        day, existing_id, version.buckets(day, existing_id) & ~mask
                    )
            for day in dates:
                version.show(
                    day.isoformat(), write_id, scope.get(day, ALL_BUCKETS_MASK)
                )
            if batch:
                version.batches[batch.stream], version.checkpoints[batch.stream] = (
                    batch.number,
                    batch.checkpoint_id,
                )
            self.versions.publish(version_number, asdict(version))
            self._merge_small_folders(version_number + 1, version)
        return WriteResult(
            dates, self._scan((day.isoformat(), write_id) for day in dates)
        )

    def _merge_small_folders(self, version_number: int, version: Version) -> None:
        def get_size(partition: tuple[str, str]) -> int:
            return sum(
                file.n_bytes for file in self.folder.files(self._name_of(*partition))
            )

        fragmented_days = [
            day
            for day, write_ids in version.writes.items()
            if len(write_ids) > MAX_FOLDERS_PER_DATE
        ]
        sorted_by_size = (
            sorted(((day, write_id) for write_id in version.writes[day]), key=get_size)
            for day in fragmented_days
        )
        small_partitions = [
            partition
            for partitions in sorted_by_size
            for partition in partitions[: -MAX_FOLDERS_PER_DATE // 2]
        ]
        if small_partitions:
            merged_id, dates = self._write(self._scan(small_partitions, version))
            merged_masks = dict.fromkeys(fragmented_days, 0)
            for day, write_id in small_partitions:
                merged_masks[day] |= version.buckets(day, write_id)
                version.show(day, write_id, 0)
            for day in map(date.isoformat, dates):
                version.show(day, merged_id, merged_masks[day])
            self.versions.publish(version_number, asdict(version))

    def _write(self, df: DataFrame) -> tuple[str, list[date]]:
        """Write ``df`` to a new folder and return the write ID and the dates written."""
        date_column = self.layout.date_column
        write_folder = self.folder.claim("write=")
        sort_columns = [date_column, BUCKET_COLUMN, *self.layout.key]
        if BUCKET_COLUMN in df.columns:
            output_df = df.select(*self.layout.schema.names, BUCKET_COLUMN)
        else:
            df = with_bucket(self.layout.conform(df), self.layout.key[0])
            output_df = rebalance_for_write(df, date_column, self.layout.key[0])
        writer = output_df.sortWithinPartitions(*sort_columns).write.options(
            **NO_SUCCESS_MARKER_OPTIONS, **PARQUET_OPTIONS
        )
        writer.partitionBy(date_column).parquet(f"{self.folder.path}/{write_folder}")
        partition_values = (
            child.partition("=")[2] for child in self.folder.subfolders(write_folder)
        )
        return write_folder.removeprefix("write="), [
            date.fromisoformat(value) for value in partition_values if value
        ]

    def _name_of(self, day: str, name: str) -> str:
        return f"write={name}/{self.layout.date_column}={day}"

    def _scan(
        self,
        partitions: Iterable[tuple[str, str]],
        version: Version | None = None,
        scope: Scope | None = None,
    ) -> DataFrame:
        """Read the given (date, write ID) partitions.

        Excludes rows masked by ``version`` and buckets that are not in ``scope`` for any date.
        """
        partitions, layout = list(partitions), self.layout
        if not partitions:
            return create_empty_df(self.spark, layout.schema)
        reader = self.spark.read.schema(
            extend_schema(layout.schema, **{BUCKET_COLUMN: INT})
        )
        root = self.folder.path
        df = reader.option("basePath", root).parquet(
            *(f"{root}/{self._name_of(*partition)}" for partition in partitions)
        )
        if scope:
            df = df.filter(build_bucket_filter(scope))
        visible = version.visible if version else {}
        partial_masks = {
            date.fromisoformat(day): visible[day]
            for day, _ in partitions
            if day in visible
        }
        return self._unhidden(df, partial_masks, "write").selectExpr(
            *layout.schema.names
        )

    def _unhidden(
        self, df: DataFrame, partial_masks: Mapping, *lookup_columns: str
    ) -> DataFrame:
        if not partial_masks:
            return df
        is_visible = in_buckets(
            self.layout.key[0], partial_masks, self.layout.date_column, *lookup_columns
        )
        return df.filter(~is_visible.eqNullSafe(False))

    def _adopted_rows(
        self, version: Version, dates: Collection[date] | None
    ) -> DataFrame | None:
        if self._adopted is None or version.replaced_all:
            return None
        replaced_dates = {date.fromisoformat(day) for day in version.replaced_dates}
        is_visible = (
            ~self.layout.on(replaced_dates)
            if dates is None
            else self.layout.on(set(dates) - replaced_dates)
        )
        partial_masks = {
            date.fromisoformat(day): masks[ADOPTED]
            for day, masks in version.visible.items()
            if ADOPTED in masks
        }
        return self._unhidden(
            self.layout.conform(self._adopted.filter(is_visible)), partial_masks
        )
