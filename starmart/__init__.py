"""starmart: a retail star schema built and refreshed with Spark.

Three CSV feeds (an order log, a user activity log and a customer research
feed) arrive as a full snapshot followed by daily increments.  The package
cleans them into staging tables, maintains the calendar, item, customer and
city dimensions, and computes a daily sales fact and a weekly customer
retention fact.  Everything is expressed with DataFrame and Spark SQL
primitives so Catalyst plans and distributes the work.

Layout:

* ``starmart.sources``   - reading feed tables, CSV files, the warehouse and JDBC
* ``starmart.functions`` - column expressions (calendar attributes, ISO weeks)
* ``starmart.operators`` - DataFrame transforms: cleaning, dimensions, facts, reports
* ``starmart.plans``     - daily loads, mart refreshes and backfills with writes
* ``starmart.streaming`` - picking up landed files with Structured Streaming
* ``starmart.jobs``      - ready-to-run jobs taking ``(spark, root)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
