"""Maintenance queries that expire superseded data or publish a warehouse copy without it."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.operators.frames import create_empty_df
from hindscore.operators.scoring import compute_daily_bucket_scores
from hindscore.plans import expiry, maintenance, publish
from hindscore.plans.truth import build_truth
from hindscore.queries.scoring import DAILY_SCORES_UPSERT_SQL, FORECAST_ERRORS_SQL
from hindscore.queries.truth import TRUTH_REPLACE_DATES_SQL
from hindscore.queries.zones import ACTIVE_ZONES_SQL, RETIRE_ZONES_SQL
from hindscore.session import run_concurrently, create_scratch_folder
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse

STORE_ALIASES = {
    "forecast_hourly": "history",
    "observed_hourly": "truth",
    "daily_scores": "scores",
}
# The column used to summarize each store in the published copy.
METRIC_COLUMNS = {
    "history": "temp_f",
    "truth": "tmpf_observed",
    "scores": "mae",
    "detail": "abs_error",
}


def _build_updated_warehouse(tables: Tables) -> Warehouse:
    """Load history, truth and scores into a warehouse, then retire zones, refresh truth and upsert new scores."""
    warehouse = Warehouse.temporary(tables)

    def load_store(name: str) -> None:
        store = warehouse.store(name)
        store.append(store.in_place(tables.read(name)))

    run_concurrently(
        tables.spark, *(partial(load_store, name) for name in STORE_ALIASES)
    )
    run_concurrently(
        tables.spark,
        lambda: maintenance.retire_zones(warehouse, tables.zones),
        lambda: build_truth(tables.read("station_files"), tables.zones, warehouse),
        lambda: warehouse.scores.upsert(compute_daily_bucket_scores(tables.pairs())),
    )
    return warehouse


def expire_replaced_data(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(0)
) -> DataFrame:
    """Load and update the history, truth and score stores, then expire the superseded data.

    Returns the initial, current and on-disk row counts and the bytes reclaimed per store and date.
    """
    tables = Tables(spark, folder)
    warehouse = _build_updated_warehouse(tables)
    stores = {name: warehouse.store(name) for name in STORE_ALIASES}
    maintenance.drop_hidden_rows(warehouse)
    removed_df = expiry.expire_unused_folders(warehouse, retention).filter(
        F.col("outcome") == expiry.REMOVED
    )

    def compute_store_stats(name: str) -> DataFrame:
        store = stores[name]
        store_removed_df = removed_df.filter(F.col("store") == name)
        count_dfs = {
            "rows_before": store.layout.conform(tables.read(name)),
            "rows_current": store.read(),
            "rows_on_disk": store.rows_on_disk(),
        }
        dfs = [
            df.select(store.layout.date_column, F.lit(1)).toDF("data_date", col)
            for col, df in count_dfs.items()
        ]
        dfs.append(
            store_removed_df.select(
                "data_date", F.col("n_bytes").alias("bytes_released")
            )
        )
        agg_exprs = (
            F.zeroifnull(F.sum(col)).alias(col)
            for col in (*count_dfs, "bytes_released")
        )
        union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return union_df.groupBy(
            F.lit(STORE_ALIASES[name]).alias("store"), "data_date"
        ).agg(*agg_exprs)

    return reduce(DataFrame.union, map(compute_store_stats, stores))


STORED_ROWS_SQL = f"""
WITH counts AS (
    SELECT 'history' AS store, snapshot_date AS data_date, rows_before, rows_after FROM ({RETIRE_ZONES_SQL})
    UNION ALL SELECT 'truth', valid_ts_utc::DATE, 1, 0 FROM observed_hourly
    UNION ALL SELECT 'truth', asos_date, 0, 1 FROM ({TRUTH_REPLACE_DATES_SQL})
    UNION ALL SELECT 'scores', asos_date, 1, 0 FROM daily_scores
    UNION ALL SELECT 'scores', asos_date, 0, 1 FROM ({DAILY_SCORES_UPSERT_SQL})
)
SELECT store, data_date, sum(rows_before)::BIGINT AS rows_before, sum(rows_after)::BIGINT AS rows_current,
       rows_current AS rows_on_disk
FROM counts
GROUP BY store, data_date
"""


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load and update history, truth, scores and detail, then copy the current data to a new warehouse.

    Returns row counts and the metric's mean per store, zone and date, reading all copied files as plain Parquet.
    """
    tables = Tables(spark, folder)
    target_path = create_scratch_folder(spark, "copy")
    source = _build_updated_warehouse(tables)
    source.detail.append(tables.pairs())
    publish.publish_warehouse(Warehouse(spark, source.root), target_path)
    target = Warehouse(spark, target_path)

    def summarize_store(name: str, metric_col: str) -> DataFrame:
        store = getattr(target, name)
        layout = store.layout
        reader = spark.read.schema(store.layout.schema)
        df = (
            reader.parquet(store.folder.path)
            if store.folder.exists()
            else create_empty_df(spark, layout.schema)
        )
        grouped = df.groupBy(F.lit(name), layout.key[0], layout.date_column)
        stats_df = grouped.agg(F.count("*"), F.count(metric_col), F.avg(metric_col))
        return stats_df.toDF(
            "store", "zone", "data_date", "n_rows", "n_values", "mean_value"
        )

    return reduce(
        DataFrame.union, map(summarize_store, METRIC_COLUMNS, METRIC_COLUMNS.values())
    )


PUBLISH_WAREHOUSE_SQL = f"""
WITH current AS (
    SELECT 'history' AS store, location_name AS zone, snapshot_ts_utc::DATE AS data_date, temp_f AS value
    FROM forecast_hourly WHERE location_name IN (SELECT zone FROM ({ACTIVE_ZONES_SQL}))
    UNION ALL SELECT 'truth', zone, asos_date, tmpf_observed FROM ({TRUTH_REPLACE_DATES_SQL})
    UNION ALL SELECT 'scores', zone, asos_date, mae FROM ({DAILY_SCORES_UPSERT_SQL})
    UNION ALL SELECT 'detail', zone, asos_date, abs_error FROM ({FORECAST_ERRORS_SQL})
)
SELECT store, zone, data_date, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
FROM current
GROUP BY ALL
"""
