"""Moving staging and mart tables to and from a relational warehouse over JDBC.

Reads split on a numeric column so executors read ranges in parallel instead of
one connection pulling the whole table; writes go partition by partition in
batches, and an overwrite truncates the table rather than dropping it, so its
definition, keys and grants stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, *,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 64) -> DataFrame:
    """Read a warehouse table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = (spark.read.jdbc(
            url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first())
        lower, upper = bounds[0], bounds[1]
    if lower is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000,
               max_connections: int | None = None) -> None:
    """Write a DataFrame to a warehouse table; ``overwrite`` truncates and reloads."""
    out = df if max_connections is None else df.coalesce(max_connections)
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", mode == "overwrite")
     .options(**(properties or {})).mode(mode).save())
