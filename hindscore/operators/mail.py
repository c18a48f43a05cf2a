"""Extract vendor exports from mailbox items. Email is the fallback for a missed capture."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.functions.times import date_range
from hindscore.operators.vendor_csv import capture_file_name, get_morning_captures
from hindscore.schemas import CAPTURE_KEY

MAIL_KIND = "MailItem"
NOON = 12

MAIL_KEY = [*CAPTURE_KEY, "half"]


@dataclass(frozen=True)
class MailFilter:
    """Match criteria for export emails: a case-sensitive subject prefix and a case-insensitive sender substring."""

    subject_prefix: str
    sender_hint: str


EXPORT_MAIL_FILTER = MailFilter(
    subject_prefix="Hourly_Temp_Export", sender_hint="ops_robot"
)


def _is_csv(file_name: Column) -> Column:
    return F.lower(file_name).endswith(".csv")


def with_outcome(
    deliveries: DataFrame, mail_filter: MailFilter = EXPORT_MAIL_FILTER
) -> DataFrame:
    """Add ``half`` (am or pm) and ``outcome`` (the first failed check, otherwise ``saved_am`` or ``saved_pm``)."""

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    half = F.when(F.hour("received_ts") < NOON, "am").otherwise("pm")
    outcome = (
        F.when(
            is_false_or_null(F.col("subject").startswith(mail_filter.subject_prefix)),
            "other_subject",
        )
        .when(is_false_or_null(F.col("kind") == MAIL_KIND), "not_mail")
        .when(
            is_false_or_null(
                F.lower("sender").contains(mail_filter.sender_hint.lower())
            ),
            "sender_mismatch",
        )
        .when(is_false_or_null(F.exists("attachments.file_name", _is_csv)), "no_csv")
        .otherwise(F.concat(F.lit("saved_"), half))
    )
    return deliveries.withColumns({"half": half, "outcome": outcome})


def audit_deliveries(
    deliveries: DataFrame, mail_filter: MailFilter = EXPORT_MAIL_FILTER
) -> DataFrame:
    """Count each feed's mailbox items by outcome."""
    return (
        with_outcome(deliveries, mail_filter)
        .groupBy("feed_id", "outcome")
        .agg(
            F.count("*").alias("n_items"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
    )


def extract_mail_attachments(
    deliveries: DataFrame, mail_filter: MailFilter = EXPORT_MAIL_FILTER
) -> DataFrame:
    """Extract the first CSV attachment of the latest accepted email per feed, received date and half-day."""
    first_csv = F.get(
        F.filter("attachments", lambda attachment: _is_csv(attachment["file_name"])), 0
    )
    arrival_order = F.struct("received_ts", "delivery_id")
    return (
        with_outcome(deliveries, mail_filter)
        .filter(F.col("outcome").startswith("saved_"))
        .withColumn("capture_date", F.col("received_ts").cast("date"))
        .groupBy(*MAIL_KEY)
        .agg(
            F.max_by("delivery_id", arrival_order).alias("delivery_id"),
            F.max_by(F.coalesce(first_csv["content"], F.lit(b"")), arrival_order).alias(
                "content"
            ),
            F.count("*").alias("n_deliveries"),
        )
        .select(
            *MAIL_KEY,
            capture_file_name(F.col("capture_date"), F.col("half")).alias("file_name"),
            "delivery_id",
            F.octet_length("content").cast("bigint").alias("n_bytes"),
            F.sha2("content", 256).alias("sha256"),
            "n_deliveries",
            "content",
        )
    )


def find_missed_captures(
    split_lines: DataFrame,
    deliveries: DataFrame,
    start_date: date,
    end_date: date,
    mail_filter: MailFilter = EXPORT_MAIL_FILTER,
) -> DataFrame:
    """Find the feeds and dates in a range with no morning capture, and report whether email can backfill each."""
    feeds = split_lines.select("feed_id").union(deliveries.select("feed_id")).distinct()
    expected = feeds.withColumn(
        "capture_date", F.explode(F.lit(date_range(start_date, end_date)))
    )
    morning_delivery_id = F.max(F.when(F.col("half") == "am", F.col("delivery_id")))
    fallbacks = (
        extract_mail_attachments(deliveries, mail_filter)
        .groupBy(*CAPTURE_KEY)
        .agg(
            F.nvl2(
                morning_delivery_id, F.lit("morning_mail"), F.lit("afternoon_only")
            ).alias("remedy"),
            morning_delivery_id.alias("delivery_id"),
        )
    )
    return (
        expected.join(get_morning_captures(split_lines), CAPTURE_KEY, "left_anti")
        .join(fallbacks, CAPTURE_KEY, "left")
        .fillna("none", "remedy")
    )
