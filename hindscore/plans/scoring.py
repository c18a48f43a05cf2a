"""Jobs that score stored forecasts against stored truth.

Multiple dates are scored in a single query plan, with the same result as scoring each separately. Forecasts
are shuffled once, which serves both the join with truth and the partitioning of the output.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hindscore.functions.times import yesterday
from hindscore.operators import mail, scoring
from hindscore.operators.frames import (
    collect_distinct_dates,
    few_values,
    prefilter_by_values,
)
from hindscore.operators.reports import mae_pivot
from hindscore.operators.truth import filter_non_null_truth
from hindscore.operators.vendor import get_vendor_forecasts
from hindscore.operators.vendor_csv import parse_file_lines
from hindscore.operators.zones import get_region_owners
from hindscore.plans.vendor import validate_captures
from hindscore.schemas import CAPTURE_KEY, SCORE_KEY
from hindscore.session import run_concurrently, materialize
from hindscore.sources.buckets import ALL_BUCKETS_MASK, Scope
from hindscore.sources.store import WriteResult
from hindscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORED = "scored"
NO_OVERLAP = "no_overlap"
MISSING_TRUTH = "missing_truth"


@dataclass(frozen=True)
class ScoringResult:
    """The dates with forecast-truth pairs, their ``aggregate_errors`` output, and the pair and score counts."""

    dates: list[date]
    groups: DataFrame
    detail_rows: int = 0
    bucket_rows: int = 0

    @property
    def scores(self) -> DataFrame:
        """The scores computed by this run."""
        return scoring.filter_bucketed(self.groups)


@dataclass(frozen=True)
class DayResult:
    """The scoring status and scores for a single date."""

    day: date
    status: str
    scores: DataFrame
    detail_rows: int = 0
    bucket_rows: int = 0

    @property
    def failed(self) -> bool:
        """Whether truth is missing. Truth with no matching forecast is not a failure."""
        return self.status == MISSING_TRUTH

    def mae_table(self) -> DataFrame:
        """Return this run's MAE by zone and bucket, pivoted by source."""
        return mae_pivot(self.scores)


def _load_pairs(
    warehouse: Warehouse,
    zones: DataFrame,
    dates: Collection[date],
    edges: Sequence[float],
    extra_vendor_lines: DataFrame | None = None,
) -> DataFrame:
    """Load the forecast-truth pairs for ``dates``, reading only partitions that can contain their forecasts."""
    vendor_lines = warehouse.vendor_lines(scoring.capture_dates_for(dates))
    if extra_vendor_lines is not None:
        vendor_lines = vendor_lines.unionByName(extra_vendor_lines)
    history = warehouse.history.read(scoring.snapshot_dates_for(dates))
    truth = scoring.scorable_truth(warehouse.truth.read(dates), zones)
    forecasts = scoring.get_all_forecasts(history, vendor_lines, zones, dates)
    # Count public forecasts only: the vendor adds about two per hour, and counting those would parse its files twice.
    n_rows = scoring.get_public_forecasts(history, dates).count()
    return scoring.compute_partitioned_errors(
        forecasts, truth, edges, len(dates), n_rows=n_rows
    )


def _upsert_scores(warehouse: Warehouse, detail: WriteResult, scope: Scope) -> int:
    """Upsert scores and return their count. Aggregating the written detail avoids rerunning the large join."""
    if not detail.dates:
        return 0
    scope, observation = {
        day: scope.get(day, ALL_BUCKETS_MASK) for day in detail.dates
    }, Observation()
    merged = warehouse.scores.merged(
        scoring.compute_daily_bucket_scores(detail.rows), scope
    )
    write_result = warehouse.scores.replace_scope(
        merged.observe(observation, F.count_if("is_new").alias("n")), scope
    )
    return observation.get["n"] if write_result.dates else 0


def _write_scores(pairs: DataFrame, warehouse: Warehouse) -> ScoringResult:
    observation = Observation()
    detail = warehouse.detail.replace_dates(
        pairs.observe(observation, F.count("*").alias("n"))
    )
    n_pairs = observation.get["n"] if detail.dates else 0
    n_scores = _upsert_scores(warehouse, detail, {})
    log.info(
        "scored %d dates: %d pairs, %d scores", len(detail.dates), n_pairs, n_scores
    )
    return ScoringResult(
        detail.dates, scoring.aggregate_errors(detail.rows), n_pairs, n_scores
    )


def score_dates(
    warehouse: Warehouse, zones: DataFrame, dates: Collection[date]
) -> ScoringResult:
    """Overwrite the detail for each date that has forecast-truth pairs, and upsert its scores by key."""
    return _write_scores(
        _load_pairs(warehouse, zones, dates, warehouse.bucket_edges), warehouse
    )


def read_affected_forecasts(
    warehouse: Warehouse, zones: DataFrame, affected_zones: DataFrame, scope: Scope
) -> DataFrame:
    """Read public and vendor forecasts covering at least ``affected_zones``, whose dates and buckets are ``scope``.

    Only those history buckets and the vendor files containing the zones' regions are read.
    For up to roughly a few thousand zones, a name filter is also pushed down to the scan. It skips other zones
    in the same buckets and also applies to an adopted history, which is not bucketed.
    """
    regions = get_region_owners(zones).join(affected_zones, "zone", "left_semi")
    zone_names, vendor_lines = run_concurrently(
        warehouse.spark,
        lambda: few_values(affected_zones, "zone"),
        lambda: warehouse.vendor_lines(scoring.capture_dates_for(scope), regions),
    )
    history = prefilter_by_values(
        warehouse.history.read(scoring.snapshot_scope_for(scope)),
        "location_name",
        zone_names,
    )
    return scoring.get_all_forecasts(history, vendor_lines, zones, scope)


def score_zone_days(
    warehouse: Warehouse, zones: DataFrame, affected_keys: DataFrame, scope: Scope
) -> None:
    """Rescore each (``zone``, ``asos_date``) in ``affected_keys``, whose buckets are given by ``scope``.

    No other bucket of any store is read or written, so cost scales with batch size rather than warehouse size.
    """
    join_keys = ["asos_date", "zone"]
    forecasts = read_affected_forecasts(
        warehouse, zones, affected_keys.select("zone").distinct(), scope
    )
    affected_keys = scoring.filter_by_active_zones(
        affected_keys.select(*join_keys).distinct(), zones
    )
    truth = filter_non_null_truth(
        warehouse.truth.read(scope).join(affected_keys, join_keys, "left_semi")
    )
    unchanged_detail = warehouse.detail.read(scope).join(
        affected_keys, join_keys, "left_anti"
    )
    pairs = scoring.compute_partitioned_errors(
        forecasts, truth, warehouse.bucket_edges, len(scope), unchanged_detail
    )
    _upsert_scores(warehouse, warehouse.detail.replace_scope(pairs, scope), scope)


def score_day(
    warehouse: Warehouse, zones: DataFrame, day: date | str | None = None
) -> DayResult:
    """Run the daily scoring job for one UTC date, by default yesterday. Raises ``ValueError`` for an invalid date."""
    day = date.fromisoformat(day) if isinstance(day, str) else day or yesterday()
    result = score_dates(warehouse, zones, [day])
    if not result.dates and not warehouse.truth.dates([day]):
        log.error("cannot score %s: there is no truth for that date", day)
        return DayResult(day, MISSING_TRUTH, result.scores)
    status = SCORED if result.dates else NO_OVERLAP
    return DayResult(day, status, result.scores, result.detail_rows, result.bucket_rows)


def rescore_history(
    warehouse: Warehouse, zones: DataFrame, edges: Sequence[float]
) -> DataFrame:
    """Rebuild all detail and scores with new bucket edges, leaving no stale bucket labels.

    The edges are saved in the warehouse for future scoring runs. Returns all rebuilt scores.
    """
    pairs = _load_pairs(warehouse, zones, warehouse.truth.dates(), edges)
    detail = warehouse.detail.replace_all(pairs)
    scores = warehouse.scores.replace_all(
        scoring.compute_daily_bucket_scores(detail.rows)
    )
    warehouse.bucket_edges = edges
    log.info("rescored %d dates with the edges %s", len(detail.dates), list(edges))
    return scores.rows


def recover_missed_days(
    warehouse: Warehouse,
    zones: DataFrame,
    deliveries: DataFrame,
    mail_filter: mail.MailFilter = mail.EXPORT_MAIL_FILTER,
) -> DataFrame:
    """Backfill missing captures from morning email attachments and rescore the affected dates.

    Afternoon files are never substituted because they would introduce look-ahead bias. Returns the scores
    that gained forecast-truth pairs, with the number of recovered pairs in ``n_recovered``.
    """
    morning_files = mail.extract_mail_attachments(deliveries, mail_filter).filter(
        F.col("half") == "am"
    )
    recovered_files = materialize(
        morning_files.join(warehouse.captured_days(), CAPTURE_KEY, "left_anti")
    )
    dates = scoring.score_dates_for(
        collect_distinct_dates(recovered_files, "capture_date")
    )
    lines = parse_file_lines(recovered_files)
    edges = warehouse.bucket_edges
    _write_scores(_load_pairs(warehouse, zones, dates, edges, lines), warehouse)
    validate_captures(recovered_files, warehouse)
    # Append last: stored files no longer count as missing, so a run interrupted before this point rescores on retry.
    warehouse.captures.append(recovered_files)

    truth = scoring.scorable_truth(warehouse.truth.read(dates), zones)
    recovered_counts = (
        scoring.compute_forecast_errors(
            get_vendor_forecasts(lines, zones), truth, edges
        )
        .groupBy(*SCORE_KEY)
        .agg(F.count("*").alias("n_recovered"))
    )
    return warehouse.scores.read(dates).join(recovered_counts, SCORE_KEY)
