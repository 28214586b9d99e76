"""Column expressions built from Spark's own functions: calendar attributes, ISO
weeks and the money-aware aggregates the reports share."""
