"""Queries for loading the zone table and retiring zones."""

from pyspark.sql import DataFrame, SparkSession

from hindscore.plans import maintenance
from hindscore.queries.text_sql import parse_double_sql, trimmed_sql, parse_integer_sql
from hindscore.sources.tables import Tables
from hindscore.sources.warehouse import Warehouse


def zones_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the manually maintained zone table, and return every row with its validation status."""
    return maintenance.check_zones(Tables(spark, folder).read("zones"))


ZONES_LOAD_SQL = f"""
WITH typed AS (
    SELECT line_no, {trimmed_sql("z.zone")} AS zone, {parse_integer_sql("z.c_region")} AS c_region,
           {trimmed_sql("z.icao")} AS icao, {trimmed_sql("z.wban")} AS wban,
           {parse_double_sql("z.lat")} AS lat, {parse_double_sql("z.lon")} AS lon
    FROM zones z
), checked AS (
    SELECT *, CASE WHEN zone IS NULL THEN 'no_zone'
                   WHEN c_region IS NULL THEN 'bad_region'
                   WHEN icao IS NULL THEN 'no_icao'
                   WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates' END AS defect
    FROM typed
), settled AS (
    SELECT * EXCLUDE (defect),
           coalesce(defect, if(line_no = max(line_no) OVER same_name, 'active', 'superseded')) AS status
    FROM checked
    WINDOW same_name AS (PARTITION BY zone, defect)
)
SELECT *, status = 'active' AND line_no = max(line_no) OVER (PARTITION BY c_region, status) AS owns_region
FROM settled
"""

ACTIVE_ZONES_SQL = f"SELECT * FROM ({ZONES_LOAD_SQL}) WHERE status = 'active'"

REGION_OWNERS_SQL = f"SELECT c_region, zone FROM ({ZONES_LOAD_SQL}) WHERE owns_region"


def retire_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Remove unlisted locations from the history, and return before and after row counts per location and date."""
    tables = Tables(spark, folder)
    return maintenance.retire_zones(
        Warehouse.temporary(tables, "forecast_hourly"), tables.zones
    )


RETIRE_ZONES_SQL = f"""
SELECT location_name, snapshot_ts_utc::DATE AS snapshot_date, count(*) AS rows_before,
       count(z.zone) AS rows_after, count(z.zone) = 0 AS removed
FROM forecast_hourly LEFT JOIN ({ACTIVE_ZONES_SQL}) z ON z.zone = location_name
GROUP BY ALL
"""
