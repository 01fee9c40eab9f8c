"""End-to-end jobs. Each public job function takes ``(spark, tables_dir)`` and returns a DataFrame."""
