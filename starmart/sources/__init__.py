"""Where data comes from and goes to: landed feed tables, CSV files, the Parquet
warehouse of staging and mart tables, and a relational warehouse over JDBC."""
