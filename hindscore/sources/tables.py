"""Read-only access to a folder of Parquet tables and the cleaned analysis inputs derived from them."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hindscore import schemas
from hindscore.operators import scoring
from hindscore.operators.frames import create_empty_df
from hindscore.operators.vendor_csv import filter_by_capture_dates, parse_morning_lines
from hindscore.operators.zones import get_active_zones
from hindscore.session import apply_defaults
from hindscore.sources.folder import Folder


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving under ``path`` with the declared schema of the table ``name``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Tables:
    """Reader for tables stored at ``<folder>/<name>.parquet``, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, without cleaning it."""
        return read_table(self.spark, name, self.path(name))

    @cached_property
    def zones(self) -> DataFrame:
        """The active zones."""
        return get_active_zones(self.read("zones"))

    @cached_property
    def history(self) -> DataFrame:
        """Forecast snapshots from the public feed."""
        return self.read("forecast_hourly")

    @cached_property
    def truth(self) -> DataFrame:
        """Hourly observations for all zones, including rows with a null temperature."""
        return self.read("observed_hourly")

    @cached_property
    def scores(self) -> DataFrame:
        """The stored daily scores, or an empty DataFrame before the first scoring run."""
        if not Folder(self.spark, self.path("daily_scores")).exists():
            return create_empty_df(self.spark, schemas.DAILY_SCORES)
        return self.read("daily_scores")

    @cached_property
    def vendor_lines(self) -> DataFrame:
        """Parsed lines from the vendor's morning captures."""
        return parse_morning_lines(self.read("vendor_raw"))

    @cached_property
    def scorable_truth(self) -> DataFrame:
        """Observed temperatures for the active zones."""
        return scoring.scorable_truth(self.truth, self.zones)

    def forecasts(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return public and vendor forecasts for ``dates`` (default: all)."""
        capture_dates = None if dates is None else scoring.capture_dates_for(dates)
        vendor_lines = parse_morning_lines(
            filter_by_capture_dates(self.read("vendor_raw"), capture_dates)
        )
        return scoring.get_all_forecasts(self.history, vendor_lines, self.zones, dates)

    def pairs(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return public and vendor forecasts joined to ground truth for ``dates`` (default: all)."""
        return scoring.compute_forecast_errors(
            self.forecasts(dates), self.scorable_truth
        )
