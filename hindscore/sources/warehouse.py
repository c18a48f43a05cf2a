"""The warehouse: a root folder containing all stores for one deployment."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hindscore import schemas
from hindscore.config import BUCKET_EDGES
from hindscore.operators.frames import create_empty_df
from hindscore.operators.history import last_snapshots_by_date
from hindscore.operators.vendor_csv import (
    filter_by_capture_dates,
    parse_file_lines,
    file_regions,
    get_morning_captures,
    parse_morning_lines,
)
from hindscore.schemas import CAPTURE_KEY
from hindscore.session import apply_defaults, create_scratch_folder
from hindscore.sources.buckets import Scope, collect_bucket_mask, in_buckets
from hindscore.sources.folder import Folder, VersionLog
from hindscore.sources.layouts import LAYOUTS, LIVE_LAYOUTS, SUMMARY_LAYOUTS
from hindscore.sources.store import DatePartitionedStore
from hindscore.sources.summaries import MaterializedSummary
from hindscore.sources.tables import Tables, read_table

STORE_LAYOUTS = LAYOUTS | LIVE_LAYOUTS | SUMMARY_LAYOUTS

ADOPTABLE_TABLES = ("forecast_hourly", "observed_hourly", "daily_scores", "vendor_raw")
ADOPTION_FILE = "adopted.json"
STREAMS_FOLDER = "_streams"
# Marker files written at the start and end of a warehouse copy.
COPY_BEGUN_FILE = "copy_begun.json"
COPY_DONE_FILE = "copy_done.json"


class Warehouse:
    """The stores under ``root``. Each store is created on first write and reads as empty until then.

    Raises ``ValueError`` if ``root`` is an incomplete copy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        folder = Folder(spark, root)
        self.root = folder.path
        self._settings = VersionLog(spark, f"{self.root}/_settings")
        self.adopted_paths = (
            folder.read_json(ADOPTION_FILE) if folder.exists(ADOPTION_FILE) else {}
        )
        if folder.exists(COPY_BEGUN_FILE):
            if not folder.exists(COPY_DONE_FILE):
                raise ValueError(
                    f"{root} is an unfinished copy; publish again to a new location"
                )
            self.adopted_paths = {
                name: f"{self.root}/{name}"
                for name in folder.read_json(COPY_DONE_FILE)["tables"]
            }

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, table_paths: Mapping[str, str]
    ) -> "Warehouse":
        """Create a warehouse that adopts existing Parquet tables, given as a mapping of name to path.

        Adopted tables are never copied or modified, so this is also a safe way to test a job on production data.
        """
        unsupported = sorted(set(table_paths) - set(ADOPTABLE_TABLES))
        if unsupported:
            raise ValueError(
                f"only {', '.join(ADOPTABLE_TABLES)} can be adopted, not {', '.join(unsupported)}"
            )
        folder = Folder(spark, root)
        if folder.subfolders():
            raise FileExistsError(f"{root} is not empty")
        folder.publish_json(ADOPTION_FILE, dict(table_paths))
        return cls(spark, root)

    @classmethod
    def temporary(cls, tables: Tables, *table_names: str) -> "Warehouse":
        """Create a scratch warehouse that adopts the named tables and lasts until the application exits."""
        root = create_scratch_folder(tables.spark, "warehouse")
        return cls.create(
            tables.spark, root, {name: tables.path(name) for name in table_names}
        )

    def store(self, name: str) -> DatePartitionedStore:
        """Return the store registered as ``name`` in ``STORE_LAYOUTS``."""
        return DatePartitionedStore(
            self.spark, f"{self.root}/{name}", STORE_LAYOUTS[name], self._adopted(name)
        )

    @cached_property
    def history(self) -> DatePartitionedStore:
        """Forecast snapshots from the public feed."""
        return self.store("forecast_hourly")

    @cached_property
    def truth(self) -> DatePartitionedStore:
        """Observed temperatures per zone and hour."""
        return self.store("observed_hourly")

    @cached_property
    def live_truth(self) -> DatePartitionedStore:
        """Provisional ground truth from the live feed, stored separately so it never overwrites archive data."""
        return self.store("live/truth")

    @cached_property
    def detail(self) -> DatePartitionedStore:
        """All scored forecast-observation pairs."""
        return self.store("score_detail")

    @cached_property
    def scores(self) -> DatePartitionedStore:
        """The daily scores."""
        return self.store("daily_scores")

    @cached_property
    def captures(self) -> DatePartitionedStore:
        """The vendor's morning files, stored as raw bytes."""
        return self.store("vendor_captures")

    @cached_property
    def last_snapshots(self) -> MaterializedSummary:
        """The last snapshot per location and date, used to find each location's latest snapshot in the history."""
        return MaterializedSummary(
            self.history, self.store("summaries/last_snapshots"), last_snapshots_by_date
        )

    @cached_property
    def capture_regions(self) -> MaterializedSummary:
        """The regions in each vendor file, used to find the files that contain a zone's forecasts."""
        return MaterializedSummary(
            self.captures, self.store("summaries/capture_regions"), file_regions
        )

    @property
    def summaries(self) -> list[MaterializedSummary]:
        """All materialized summaries, which exist only to reduce scans of their source stores."""
        return [self.last_snapshots, self.capture_regions]

    @property
    def bucket_edges(self) -> list[float]:
        """Lead-time bucket edges shared by all scoring jobs in this warehouse, so labels stay consistent."""
        return self._settings.latest()[1].get("bucket_edges", list(BUCKET_EDGES))

    @bucket_edges.setter
    def bucket_edges(self, edges: Sequence[float]) -> None:
        version, settings = self._settings.latest()
        self._settings.publish(version, settings | {"bucket_edges": list(edges)})

    def vendor_lines(
        self, dates: Collection[date] | None = None, regions: DataFrame | None = None
    ) -> DataFrame:
        """Return parsed lines from the morning captures. A stored file overrides adopted lines with its file name.

        If ``regions`` is given, most lines with any other ``c_region`` are filtered out before parsing, and
        stored files known to contain none of the regions are skipped.
        """
        if not self.captures.dates(dates):
            lines = parse_morning_lines(self._split_lines(dates))
        else:
            lines = parse_file_lines(
                self.captures.read(
                    dates if regions is None else self._captures_with(regions, dates)
                )
            )
            if "vendor_raw" in self.adopted_paths:
                adopted_lines = parse_morning_lines(self._split_lines(dates))
                lines = adopted_lines.join(
                    self.captures.read(dates), CAPTURE_KEY, "left_anti"
                ).unionByName(lines)
        return (
            lines
            if regions is None
            else lines.filter(
                in_buckets("c_region", collect_bucket_mask(regions, "c_region"))
            )
        )

    def captured_days(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the distinct (feed, date) pairs that have a stored or adopted morning capture."""
        stored_keys = self.captures.read(dates).select(*CAPTURE_KEY)
        return (
            get_morning_captures(self._split_lines(dates))
            .unionByName(stored_keys)
            .distinct()
        )

    def _captures_with(
        self, regions: DataFrame, dates: Collection[date] | None
    ) -> Scope:
        fresh_df, stale_scope = self.capture_regions.split(dates)
        matched_scope = self.captures.scope_of(
            fresh_df.join(regions, "c_region", "left_semi")
        )
        return {
            day: matched_scope.get(day, 0) | stale_scope.get(day, 0)
            for day in {*matched_scope, *stale_scope}
        }

    def _adopted(self, name: str) -> DataFrame | None:
        path = self.adopted_paths.get(name)
        return read_table(self.spark, name, path) if path else None

    def _split_lines(self, dates: Collection[date] | None) -> DataFrame:
        lines = self._adopted("vendor_raw")
        return (
            create_empty_df(self.spark, schemas.VENDOR_RAW)
            if lines is None
            else filter_by_capture_dates(lines, dates)
        )
