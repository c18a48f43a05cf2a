"""Ad hoc SQL over the history and the scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hindscore.operators.history import get_latest_rows, snapshot_catalog


def register_views(history: DataFrame, scores: DataFrame) -> None:
    """Register ``forecast_hourly``, ``snapshots``, ``latest_forecast`` and ``scores`` as temporary views."""
    history.createOrReplaceTempView("forecast_hourly")
    snapshot_catalog(history).createOrReplaceTempView("snapshots")
    get_latest_rows(history, thin_first=False).createOrReplaceTempView(
        "latest_forecast"
    )
    scores.createOrReplaceTempView("scores")


def run_sql(
    history: DataFrame,
    scores: DataFrame,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query against the four views, binding ``parameters`` to its ``:name`` markers."""
    register_views(history, scores)
    return history.sparkSession.sql(query, args=dict(parameters or {}))
