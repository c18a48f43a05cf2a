"""Parse and validate the manually maintained table of zones and their stations, regions and coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindscore.functions.reuse import built_once
from hindscore.functions.text import null_if_blank, number, whole_number
from hindscore.operators.frames import last_by, select_once


@built_once
def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("zone"), "no_zone")
        .when(F.isnull("c_region"), "bad_region")
        .when(F.isnull("icao"), "no_icao")
        .when(F.isnull("lat") | F.isnull("lon"), "bad_coordinates")
    )


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and add ``defect``: the first failed check, or null if valid."""
    parsed = select_once(
        lines,
        "line_no",
        zone=null_if_blank("zone"),
        c_region=whole_number("c_region"),
        icao=null_if_blank("icao"),
        wban=null_if_blank("wban"),
        lat=number("lat"),
        lon=number("lon"),
    )
    return parsed.withColumn("defect", _rejection_reason())


def get_active_zones(lines: DataFrame) -> DataFrame:
    """Return the last valid line for each zone name. All jobs use these zones."""
    return last_by(
        _parse_and_validate_lines(lines).filter(F.isnull("defect")).drop("defect"),
        ["zone"],
        "line_no",
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the line number and ``reason`` for each line that fails validation."""
    return (
        _parse_and_validate_lines(lines)
        .filter(F.isnotnull("defect"))
        .select("line_no", F.col("defect").alias("reason"))
    )


def get_region_owners(zones: DataFrame) -> DataFrame:
    """Map each vendor region to its owner, the last active zone that lists the region."""
    return zones.groupBy("c_region").agg(F.max_by("zone", "line_no").alias("zone"))


def get_zone_statuses(lines: DataFrame) -> DataFrame:
    """Return every parsed line with ``owns_region`` and a ``status``: active, superseded or its rejection reason."""
    zones = get_active_zones(lines)
    active = zones.select("line_no", F.lit("active").alias("in_use"))
    owners = zones.groupBy("c_region").agg(F.max("line_no").alias("line_no"))
    return (
        _parse_and_validate_lines(lines)
        .join(active, "line_no", "left")
        .join(owners.select("line_no", F.lit(True).alias("owner")), "line_no", "left")
        .withColumns(
            {
                "status": F.coalesce("defect", "in_use", F.lit("superseded")),
                "owns_region": F.isnotnull("owner"),
            }
        )
        .drop("defect", "in_use", "owner")
    )


def create_single_location(
    spark: SparkSession, name: str, lat: float, lon: float
) -> DataFrame:
    """Create a one-row zones DataFrame for ingesting a location that is not in the zone table."""
    return spark.range(1).select(
        F.lit(name).alias("zone"),
        F.lit(float(lat)).alias("lat"),
        F.lit(float(lon)).alias("lon"),
    )


def as_locations(zones: DataFrame, *columns: str) -> DataFrame:
    """Select ``zone`` as ``location_name`` to match the forecast history, along with ``columns``."""
    return zones.select(F.col("zone").alias("location_name"), *columns)
