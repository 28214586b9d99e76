"""Jobs on delivered files: reading, cleaning, header checks and load counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import exports
from starmart.operators import files as file_ops
from starmart.operators import reports
from starmart.operators.cleaning import clean_lines
from starmart.operators.joins import join_small
from starmart.schemas import ACTIVITY, FEEDS, ORDERS, RESEARCH
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables

# Business date the single-day jobs run for unless told otherwise.
DEFAULT_BUSINESS_DATE = "2026-03-07"


def file_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late each increment file landed and whether it overtook a later date's file."""
    return file_ops.arrival_lateness(FeedTables(spark, root).files())


def validate_feed_headers(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Check every file's header and list the files that cannot be loaded in a quarantine table.

    The report is written once; the quarantine table holds its invalid rows
    with the file's slot, and the loads in :mod:`starmart.plans.loads` skip those files.
    Returns the report read back from storage.
    """
    tables = FeedTables(spark, root)
    out = quarantine or new_work_dir(spark, "header-check")
    report = file_ops.header_checks(tables.feed_files())
    report.write.mode("overwrite").parquet(f"{out}/header_report")
    checked = spark.read.parquet(f"{out}/header_report")
    invalid = join_small(checked.where(~F.col("valid")),
                         tables.feed_files().select("file_id", "batch_date", "shard",
                                                    "delivery", "file_name"),
                         "file_id", bound_rows=tables.file_count())
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def staged_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines read, lines its cleaning keeps, and duplicates dropped."""
    t = FeedTables(spark, root)
    return file_ops.load_counts(t.files(), {f: t.lines(f) for f in FEEDS}, t.file_count())


def duplicate_uniq_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order uniq_ids on more than one line of the latest deliveries, inside or across files."""
    lines = FeedTables(spark, root).file_lines(ORDERS)
    return reports.duplicate_uniq_ids(lines)


def _clean_all(spark, root, feed) -> DataFrame:
    lines = FeedTables(spark, root).file_lines(feed, latest_only=False)
    return clean_lines(lines, feed).drop("shard", "kind", "delivery")


def clean_order_files(spark: SparkSession, root: str) -> DataFrame:
    """Every order file, every delivery, cleaned on its own."""
    return _clean_all(spark, root, ORDERS)


def clean_activity_files(spark: SparkSession, root: str) -> DataFrame:
    """Every activity file cleaned on its own."""
    return _clean_all(spark, root, ACTIVITY)


def clean_research_files(spark: SparkSession, root: str) -> DataFrame:
    """Every customer research file with the default status; no line is dropped."""
    return _clean_all(spark, root, RESEARCH)


def _read_orders(tables: FeedTables, files: DataFrame) -> DataFrame:
    files = files.select("file_id", "batch_date", "header")
    lines = join_small(tables.lines(ORDERS), files, "file_id", bound_rows=tables.file_count())
    return file_ops.bound_by_header(lines, ORDERS)


def read_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every order snapshot file as delivered, bound to columns by header name."""
    t = FeedTables(spark, root)
    files = t.files().where((F.col("feed") == ORDERS) & (F.col("kind") == "snapshot"))
    return _read_orders(t, files)


def read_order_increment(spark: SparkSession, root: str, ds=DEFAULT_BUSINESS_DATE) -> DataFrame:
    """Lines of the order increment for ``ds`` (latest delivery per shard), as delivered.

    Fails when no order increment file exists for ``ds``.
    """
    t = FeedTables(spark, root)
    files = t.files().where((F.col("feed") == ORDERS) & (F.col("kind") == "increment")
                            & (F.col("batch_date") == F.lit(ds).cast("date")) & F.col("is_latest"))
    if files.isEmpty():
        raise FileNotFoundError(f"no {ORDERS} increment file for {ds}")
    return _read_orders(t, files)


def staging_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, batch date and shard: lines the load ledger recorded and lines staging holds."""
    tables = FeedTables(spark, root)
    return file_ops.staging_reconciliation(tables.table("load_ledger"), tables.table("staged_lines"))


def malformed_csv_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the raw CSV exports that doesn't fit its column's type, and every broken line."""
    tables = FeedTables(spark, root)
    files = tables.table("csv_files")
    return exports.unreadable(exports.read_exports(files, tables.table("csv_lines"), files.count()))
