"""End-to-end jobs. Each takes ``(spark, tables_dir, **params)``, reads named Parquet tables
from ``tables_dir`` and returns the result DataFrame."""
