"""Reading, storing and passing on tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import starmart
from starmart.session import new_work_dir


def share_package(spark: SparkSession) -> None:
    """Let Python workers on machines that see this folder import the package without an installation."""
    folder = str(Path(starmart.__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    if folder not in (known := environment.get("PYTHONPATH", "")).split(":"):
        environment["PYTHONPATH"] = f"{known}:{folder}".strip(":")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the cluster's shared folder and read back.

    It cuts lineage: what reads the result needs no recomputation when an executor is lost.
    """
    spark = table.sparkSession
    folder = new_work_dir(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
