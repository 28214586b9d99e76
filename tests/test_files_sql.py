"""File-level jobs against independently written DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs import files
from starmart.sources.feed_tables import FeedTables

JOBS = ["file_arrival_lateness", "staged_load_counts", "duplicate_uniq_ids", "clean_order_files",
        "clean_activity_files", "clean_research_files", "read_order_snapshot",
        "read_order_increment", "validate_feed_headers", "staging_reconciliation"]


def test_files_that_land_later_are_seen(spark, sf0001, tmp_path):
    """The catalog is read anew, and a re-delivery without a required column leaves the earlier one in place."""
    landed = FeedTables(spark, sf0001).feed_files()
    first = landed.where("feed = 'user_order_log'").orderBy("file_id").limit(1)
    path = str(tmp_path / "feed_files.parquet")
    first.write.parquet(path)
    tables = FeedTables(spark, str(tmp_path))
    assert [r["is_latest"] for r in tables.files().collect()] == [True]
    bad = first.withColumns({"file_id": F.col("file_id") + 100000, "delivery": F.lit(9), "header": F.array(F.lit("id"))})
    bad.write.mode("append").parquet(path)
    found = {r["delivery"]: (r["is_latest"], r["superseded"]) for r in FeedTables(spark, str(tmp_path)).files().collect()}
    assert found == {1: (True, True), 9: (False, False)}


def test_increment_for_missing_date_fails(spark, sf001):
    with pytest.raises(FileNotFoundError):
        files.read_order_increment(spark, sf001, ds="2030-01-01")
