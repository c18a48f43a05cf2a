"""Run the forecast verification jobs on a warehouse.

Input paths ending in .parquet are read as tables. Any other path is read as raw landed files:
a CSV for zones, and a folder for documents, station files and vendor exports.
Result tables are printed in full, or written by the executors if --output is given.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import batched, chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.functions.metrics import resolve_bucket
from hindscore.functions.times import is_timestamp_on_dates, yesterday
from hindscore.operators import diagnostics, health, history, reports, revisions
from hindscore.operators.mail import EXPORT_MAIL_FILTER, MailFilter
from hindscore.operators.truth import summarize_origins_by_date
from hindscore.operators.zones import get_active_zones, create_single_location
from hindscore.plans import (
    backfill,
    cycle,
    expiry,
    exports,
    ingest,
    maintenance,
    scoring,
    truth,
    vendor,
    views,
)
from hindscore.plans.latest import read_latest_rows
from hindscore.plans.publish import publish_warehouse
from hindscore.plans.replacement import get_feed_folders, write_replacement_feed
from hindscore.session import build_session, cached
from hindscore.sources import landed
from hindscore.sources.folder import get_latest_build_path
from hindscore.sources.manifest import MANIFEST
from hindscore.sources.tables import read_table, stream_table
from hindscore.sources.warehouse import Warehouse
from hindscore.streaming import alarms
from hindscore.streaming import errors as error_streams
from hindscore.streaming import feeds as feed_streams
from hindscore.streaming import history as history_streams
from hindscore.streaming import truth as truth_streams

ROWS_PER_PAGE = 1000
EXPIRY_INTERVAL_S = 600

LANDED_READERS = {
    "zones": landed.read_zone_file,
    "forecast_documents": landed.read_documents,
    "station_files": landed.read_station_files,
    "vendor_files": landed.read_exports,
}

# Job name -> (start function, source tables, whether zones are required).
STREAMS = {
    "ingest": (feed_streams.stream_forecast_ingest, ["forecast_documents"], True),
    "capture": (feed_streams.stream_vendor_capture, ["vendor_files"], False),
    "truth": (truth_streams.stream_hourly_truth, ["observations"], True),
    "scores": (feed_streams.stream_incremental_scores, ["observed_hourly"], True),
    "latest": (history_streams.stream_latest_forecast, ["forecast_hourly"], False),
    "stability": (
        history_streams.stream_forecast_stability,
        ["forecast_hourly"],
        False,
    ),
    "uptime": (history_streams.stream_feed_uptime, ["forecast_hourly"], False),
    "errors": (
        error_streams.stream_live_errors,
        ["forecast_hourly", "observed_hourly"],
        True,
    ),
    "silence": (alarms.stream_station_silence, ["observations"], False),
}

# Report name -> (source store, operator applied to its rows).
REPORTS = {
    "snapshots": ("forecast_hourly", history.snapshot_catalog),
    "latest": ("forecast_hourly", history.forecast_table),
    "locations": ("forecast_hourly", history.zone_metadata),
    "stability": ("forecast_hourly", revisions.stability_curve),
    "scores": ("daily_scores", reports.latest_scores),
    "summary": ("daily_scores", reports.weighted_score_summary),
    "head-to-head": ("daily_scores", reports.source_head_to_head),
    "units": ("daily_scores", health.unit_drift_check),
    "warnings": ("ingest_warnings", lambda df: df),
    "gaps": ("observed_hourly", health.truth_gaps),
    "spikes": ("observed_hourly", health.truth_spikes),
    "worst-hours": ("score_detail", diagnostics.worst_hours),
    "hour-of-day": ("score_detail", diagnostics.error_by_hour_of_day),
}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


# Option definitions for all commands. Options without a default are required.
OPTIONS = {
    "adopt": {
        "type": _parse_assignment,
        "nargs": "*",
        "default": [],
        "metavar": "TABLE=PATH",
    },
    "zones": {"help": "the zone table"},
    "documents": {"help": "the public feed's XML documents"},
    "station_files": {"help": "the station archive's daily files"},
    "sightings": {"help": "the vendor's overwritten exports"},
    "deliveries": {"help": "a table of mailbox items"},
    "folder": {"help": "the folder to import"},
    "output": {
        "help": "the folder to write to; a table goes to a new one, as CSV if it ends in .csv, else Parquet"
    },
    "name": {"help": "the location's name"},
    "lat": {"type": float},
    "lon": {"type": float},
    "zone": {"help": "a zone's exact name"},
    "names": {"nargs": "+", "help": "zones' exact names"},
    "export": {"help": "the folder of a dashboard export"},
    "export_folders": {
        "nargs": "*",
        "default": [],
        "help": "exports whose old builds count too",
    },
    "retention_hours": {
        "type": float,
        "default": 0.0,
        "help": "how long data must have been out of use",
    },
    "expire_after_hours": {
        "type": float,
        "default": None,
        "help": "remove this run's own replaced data so much later",
    },
    "bucket": {
        "default": None,
        "help": "a lead-time bucket such as 24-48h (default: that of the next day)",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "an instant in UTC (default: now)",
    },
    "day": {
        "type": date.fromisoformat,
        "default": None,
        "help": "a UTC date (default: yesterday)",
    },
    "today": {
        "type": date.fromisoformat,
        "default": None,
        "help": "the date to look back from",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": None,
        "help": "default: all",
    },
    "start": {"type": date.fromisoformat},
    "end": {"type": date.fromisoformat},
    "valid": {"type": datetime.fromisoformat, "help": "the hour predicted, in UTC"},
    "dry_run": {
        "action": "store_true",
        "default": False,
        "help": "only report what is missing",
    },
    "truth_only": {"action": "store_true", "default": False, "help": "do not score"},
    "edges": {"type": float, "nargs": "+", "help": "bucket edges in hours"},
    "subject_prefix": {"default": EXPORT_MAIL_FILTER.subject_prefix},
    "sender_hint": {"default": EXPORT_MAIL_FILTER.sender_hint},
    "default_zone": {"default": None, "help": "the zone that the dashboard opens with"},
    "text": {"help": "a SQL question"},
    "parameters": {
        "type": _parse_assignment,
        "nargs": "*",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "report": {"choices": list(REPORTS)},
    "job": {"choices": list(STREAMS)},
    "inputs": {
        "nargs": "+",
        "help": "the folder of arriving files for each table followed",
    },
    "every": {
        "default": None,
        "help": "such as '10 minutes' (default: take what has arrived, then end)",
    },
}


def _print_table(df: DataFrame, max_rows: int | None) -> None:
    """Print a DataFrame in pages, holding one partition in memory at a time. Report truncation by ``max_rows``."""
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    string_df = renamed_df.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
            for name in renamed_df.columns
        )
    )
    row_iter = (
        string_df.toLocalIterator()
        if max_rows is None
        else iter(string_df.take(max_rows + 1))
    )
    pages = batched(islice(row_iter, max_rows), ROWS_PER_PAGE)
    for page in chain([next(pages, ())], pages):
        widths = [max(map(len, column)) for column in zip(df.columns, *page)]
        border = "+".join(["", *("-" * width for width in widths), ""])
        header, *lines = (
            "|".join(["", *map(str.ljust, row, widths), ""])
            for row in (df.columns, *page)
        )
        print(border, header, border, *lines, border, "", sep="\n")
    if next(row_iter, None):
        print(f"only the first {max_rows} rows are shown")


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


class Commands:
    """CLI subcommands. Each public method is a command whose parameter names are keys in ``OPTIONS``.

    A method returns True to signal a job failure to the scheduler.
    """

    def __init__(self, spark: SparkSession, root: str, max_rows: int | None):
        self._spark, self._max_rows = spark, max_rows
        self._warehouse = Warehouse(spark, root)

    def _read(self, table: str, path: str) -> DataFrame:
        if table in LANDED_READERS and not _is_parquet_path(path):
            return LANDED_READERS[table](self._spark, path)
        return read_table(self._spark, table, path)

    def _follow(self, table: str, path: str) -> DataFrame:
        landing_folder, _, basename = path.rstrip("/").rpartition("/")
        if table == "forecast_documents" and basename == MANIFEST:
            return landed.stream_registered_documents(self._spark, landing_folder)
        if table == "forecast_documents" and not _is_parquet_path(path):
            return landed.read_documents(self._spark, path, as_stream=True)
        return stream_table(self._spark, table, path)

    def _zone_lines(self, zones: str) -> DataFrame:
        zone_lines_df = self._read("zones", zones)
        if get_active_zones(zone_lines_df).isEmpty():
            raise ValueError(f"{zones} has no usable zone")
        return zone_lines_df

    def _active(self, zones: str) -> DataFrame:
        return get_active_zones(self._zone_lines(zones))

    def _deliver(self, df: DataFrame, output: str | None, sort: bool = True) -> None:
        if output is None:
            _print_table(df.orderBy(*df.columns[:3]) if sort else df, self._max_rows)
        elif output.rstrip("/").endswith(".csv"):
            df.write.csv(output, **exports.CSV_OPTIONS)
        else:
            df.write.parquet(output)

    def _documents(self, path: str, dates: Sequence[date] | None) -> DataFrame:
        if not _is_parquet_path(path):
            return landed.read_documents(self._spark, path, dates)
        documents_df = self._read("forecast_documents", path)
        return (
            documents_df
            if dates is None
            else documents_df.filter(is_timestamp_on_dates("snapshot_ts_utc", dates))
        )

    def _summarise(self, result: ingest.IngestResult) -> None:
        print(
            f"{result.ok} documents ok, {result.already_stored} already stored, {result.failed} failed"
        )
        for warning_type, count in result.warning_counts.items():
            print(f"warning: {count} {warning_type}")

    def init(self, adopt: Sequence[tuple[str, str]]) -> None:
        """Initialize a warehouse from existing Parquet tables without copying them."""
        Warehouse.create(self._spark, self._warehouse.root, dict(adopt))

    def import_history(self, folder: str) -> None:
        """Import missing snapshots into the forecast history from a folder of Parquet files."""
        maintenance.import_history(
            landed.read_history_folder(self._spark, folder), self._warehouse
        )

    def import_captures(self, folder: str) -> None:
        """Upsert and validate morning files from a vendor archive laid out as <feed id>/<date>.csv."""
        dates = self._warehouse.captures.upsert(
            landed.read_captures(self._spark, folder)
        )
        vendor.validate_captures(self._warehouse.captures.read(dates), self._warehouse)

    def check_zones(self, zones: str, output: str | None = None) -> None:
        """List the inactive rows of the zone table, with the reason for each."""
        self._deliver(
            maintenance.check_zones(self._read("zones", zones)).filter(
                "status <> 'active'"
            ),
            output,
        )

    def ingest(self, documents: str, zones: str, dates: Sequence[date] | None) -> bool:
        """Append new forecast documents for all active zones to the history."""
        result = ingest.ingest_all_zones(
            self._documents(documents, dates), self._zone_lines(zones), self._warehouse
        )
        self._summarise(result.documents)
        print(f"{result.bad_zone_lines} zone lines rejected")
        return result.failed

    def ingest_location(
        self,
        documents: str,
        name: str,
        lat: float,
        lon: float,
        dates: Sequence[date] | None,
    ) -> bool:
        """Append new forecast documents for a single named location to the history."""
        location_df = create_single_location(self._spark, name, lat, lon)
        result = ingest.ingest_forecasts(
            self._documents(documents, dates), location_df, self._warehouse
        )
        self._summarise(result)
        return result.failed > 0

    def record(self, documents: str, dates: Sequence[date] | None) -> None:
        """Register landed documents in their folder's manifest so reads of those dates skip file listing."""
        landed.register_documents(self._spark, documents, dates)

    def truth(
        self, station_files: str, zones: str, dates: Sequence[date] | None
    ) -> bool:
        """Build hourly ground truth from the station archive files."""
        files_df = self._read("station_files", station_files)
        return truth.build_truth(
            files_df, self._active(zones), self._warehouse, dates
        ).failed

    def reconcile(
        self, dates: Sequence[date] | None, output: str | None = None
    ) -> None:
        """Fill gaps in archived ground truth from live data, write to a separate store, and report mismatches."""
        self._deliver(
            summarize_origins_by_date(
                truth.reconcile_live_truth(self._warehouse, dates).rows
            ),
            output,
        )

    def capture(self, sightings: str) -> None:
        """Archive vendor exports by the date they were written."""
        result = vendor.capture_vendor_files(
            self._read("vendor_files", sightings), self._warehouse
        )
        vendor.validate_captures(
            self._warehouse.captures.read(result.seen_dates), self._warehouse
        )
        self._deliver(result.actions().groupBy("action").count(), None)

    def mail(self, deliveries: str, subject_prefix: str, sender_hint: str) -> None:
        """Save the vendor's morning and afternoon files from mailbox items."""
        deliveries_df = self._read("vendor_deliveries", deliveries)
        vendor.recover_vendor_mail(
            deliveries_df, self._warehouse, MailFilter(subject_prefix, sender_hint)
        )

    def score(self, zones: str, day: date | None, output: str | None = None) -> bool:
        """Score one date's forecasts against ground truth."""
        result = scoring.score_day(self._warehouse, self._active(zones), day)
        print(
            f"{result.day}: {result.status}, {result.detail_rows} pairs, {result.bucket_rows} scores"
        )
        self._deliver(result.mae_table(), output)
        return result.failed

    def backfill(
        self,
        station_files: str,
        zones: str,
        start: date,
        end: date,
        dry_run: bool,
        truth_only: bool,
        output: str | None = None,
    ) -> bool:
        """Backfill missing ground truth and score every date in a range."""
        files_df = self._read("station_files", station_files)
        flags = {"dry_run": dry_run, "truth_only": truth_only}
        result = backfill.backfill(
            self._warehouse, self._active(zones), files_df, start, end, **flags
        )
        self._deliver(result.report, output)
        return bool(result.failed_dates)

    def cycle(
        self, documents: str, sightings: str, station_files: str, zones: str
    ) -> bool:
        """Ingest all three feeds, then score the dates that received ground truth."""
        paths = {
            "forecast_documents": documents,
            "vendor_files": sightings,
            "station_files": station_files,
        }
        zone_lines_df = self._zone_lines(zones)
        feed_dfs = [self._read(table, path) for table, path in paths.items()]
        bad_line_count = ingest.report_bad_zone_lines(zone_lines_df)
        result = cycle.run_cycle(
            self._warehouse, get_active_zones(zone_lines_df), *feed_dfs
        )
        maintenance.refresh_summaries(self._warehouse)
        print("scored:", *result.scored_dates)
        return result.failed or bad_line_count > 0

    def rescore(self, zones: str, edges: Sequence[float]) -> None:
        """Recompute all scores with new lead-time buckets, which also apply to future scoring runs."""
        scoring.rescore_history(self._warehouse, self._active(zones), edges)

    def recover(
        self,
        deliveries: str,
        zones: str,
        subject_prefix: str,
        sender_hint: str,
        output: str | None = None,
    ) -> None:
        """Recover missed vendor captures from mailbox items and rescore the affected dates."""
        deliveries_df = self._read("vendor_deliveries", deliveries)
        mail_filter = MailFilter(subject_prefix, sender_hint)
        self._deliver(
            scoring.recover_missed_days(
                self._warehouse, self._active(zones), deliveries_df, mail_filter
            ),
            output,
        )

    def retire(self, zones: str, output: str | None = None) -> None:
        """Remove locations that are no longer active zones from the history."""
        self._deliver(
            maintenance.retire_zones(self._warehouse, self._active(zones)).filter(
                "removed"
            ),
            output,
        )

    def compact(self, dates: Sequence[date] | None, output: str | None = None) -> None:
        """Compact and deduplicate the history, and rewrite all stores without their superseded rows."""
        maintenance.drop_hidden_rows(self._warehouse)
        self._deliver(maintenance.compact_history(self._warehouse, dates), output)

    def refresh(self) -> None:
        """Refresh the summaries that the latest-forecast query and the score stream use for data skipping."""
        maintenance.refresh_summaries(self._warehouse)

    def publish(self, output: str) -> None:
        """Copy the current data to a new, self-contained warehouse, excluding superseded and retired rows."""
        for stats in publish_warehouse(self._warehouse, output):
            print(
                f"{stats.store}: {stats.n_rows} rows, {stats.source_bytes} bytes before, {stats.copy_bytes} now"
            )

    def unused(
        self,
        retention_hours: float,
        export_folders: Sequence[str],
        output: str | None = None,
    ) -> None:
        """List folders unused for the retention period, with their sizes, for a retention policy to delete."""
        retention = timedelta(hours=retention_hours)
        self._deliver(
            expiry.expire_unused_folders(
                self._warehouse, retention, True, export_folders
            ).drop("outcome"),
            output,
        )

    def export(self, output: str, default_zone: str | None) -> None:
        """Export the dashboard data as JSON."""
        store_dfs = self._warehouse.history.read(), self._warehouse.scores.read()
        print(exports.export_zone_reports(*store_dfs, output, default_zone))

    def weekly(self, output: str) -> None:
        """Export the weekly source comparison as CSV."""
        exports.export_weekly_report(self._warehouse.scores.read(), output)
        print(get_latest_build_path(self._spark, output))

    def replacement_feed(
        self, zones: str, output: str, dates: Sequence[date] | None
    ) -> bool:
        """Write the public forecast as daily files in the vendor's format, and list any missing zones."""
        result = write_replacement_feed(
            self._warehouse.history.read(), self._active(zones), output, dates
        )
        for day, folder in get_feed_folders(self._spark, output).items():
            if dates is None or day in dates:
                print(folder)
        self._deliver(result.unserved, None)
        return bool(result.unserved_counts)

    def fetch(self, export: str, names: Sequence[str]) -> bool:
        """Print full reports for the given zones from a dashboard export, one JSON line per part."""
        result = exports.fetch_zone_reports(self._spark, export, names)
        json_df = result.parts.orderBy("zone", "part").select(
            F.to_json(F.struct("*"), exports.JSON_OPTIONS)
        )
        for (json_line,) in json_df.toLocalIterator():
            print(json_line)
        return bool(result.missing)

    def show(self, report: str, bucket: str | None, output: str | None = None) -> None:
        """Print a report on the warehouse stores."""
        store, operator = REPORTS[report]
        df = (
            read_latest_rows(self._warehouse)
            if report == "latest"
            else self._warehouse.store(store).read()
        )
        edges = self._warehouse.bucket_edges
        if operator is reports.source_head_to_head:
            operator = partial(operator, bucket=resolve_bucket(edges, bucket))
        elif bucket and "bucket" not in df.columns:
            raise ValueError(f"the report {report} has no buckets")
        elif bucket:
            df = df.filter(F.col("bucket") == resolve_bucket(edges, bucket))
        self._deliver(operator(df), output)

    def ranking(
        self, today: date | None, bucket: str | None, output: str | None = None
    ) -> None:
        """Rank zones by the public feed's trailing seven-day MAE for one lead-time bucket."""
        bucket = resolve_bucket(self._warehouse.bucket_edges, bucket)
        ranked_df = reports.trailing_mae(
            self._warehouse.scores.read(),
            today or datetime.now(UTC).date(),
            bucket=bucket,
        )
        self._deliver(ranked_df.select("position", "zone", "mae_7d", "days"), output)

    def drift(self, valid: datetime, output: str | None = None) -> None:
        """Print every forecast for one valid hour."""
        self._deliver(
            history.compute_forecast_drift(self._warehouse.history.read(), valid),
            output,
        )

    def drilldown(self, zone: str, day: date | None, output: str | None = None) -> None:
        """Print the forecast-observation pairs used to score one zone on one date."""
        self._deliver(
            diagnostics.error_drilldown(
                self._warehouse.detail.read([day or yesterday()]), zone
            ),
            output,
        )

    def freshness(
        self, zones: str, as_of: datetime | None, output: str | None = None
    ) -> bool:
        """List zones whose public feed is stale."""
        freshness_df = health.feed_freshness(
            self._warehouse.history.read(),
            self._active(zones),
            as_of or datetime.now(UTC),
        )
        with cached(freshness_df.filter("stale")) as stale_df:
            self._deliver(stale_df, output)
            return not stale_df.isEmpty()

    def silences(self, as_of: datetime | None, output: str | None = None) -> bool:
        """List stations with no observations for more than 90 minutes, as tracked by the silence stream."""
        outages_df = alarms.detect_station_outages(
            self._warehouse, as_of or datetime.now(UTC)
        )
        with cached(
            outages_df.filter("heard_again IS NULL").drop("heard_again")
        ) as open_outages_df:
            self._deliver(open_outages_df, output)
            return not open_outages_df.isEmpty()

    def sql(
        self,
        text: str,
        parameters: Sequence[tuple[str, str]],
        output: str | None = None,
    ) -> None:
        """Run a SQL query against the forecast_hourly, snapshots, latest_forecast and scores views."""
        store_dfs = self._warehouse.history.read(), self._warehouse.scores.read()
        self._deliver(
            views.run_sql(*store_dfs, text, dict(parameters)), output, sort=False
        )

    def stream(
        self,
        job: str,
        inputs: Sequence[str],
        every: str | None,
        expire_after_hours: float | None,
        zones: str | None = None,
    ) -> None:
        """Run a streaming job, resuming from its last checkpoint."""
        start_stream, tables, needs_zones = STREAMS[job]
        if len(inputs) != len(tables) or (needs_zones and not zones):
            raise ValueError(
                f"{job} needs --inputs for {' and '.join(tables)}{', and --zones' * needs_zones}"
            )
        input_dfs = [self._follow(table, path) for table, path in zip(tables, inputs)]
        if needs_zones:
            input_dfs.append(self._active(zones))
        query = start_stream(*input_dfs, self._warehouse, every)
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(EXPIRY_INTERVAL_S)
            if expire_after_hours is not None:
                expiry.expire_unused_folders(
                    self._warehouse, timedelta(hours=expire_after_hours)
                )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hindscore", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the stores"
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        help="print at most so many rows of a table (default: all)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            option = OPTIONS[parameter.name]
            required = "default" not in option and parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", required=required, **option
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 if the job failed and 2 for invalid arguments."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("hindscore").setLevel(logging.INFO)
    method = options.pop("method")
    try:
        commands = Commands(
            build_session(), options.pop("warehouse"), options.pop("max_rows")
        )
        return 1 if method(commands, **options) else 0
    except ValueError as exc:
        print(f"hindscore: {exc}", file=sys.stderr)
        return 2
