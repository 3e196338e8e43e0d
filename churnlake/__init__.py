"""A layered customer churn data lake on Spark: ETL, data quality, analytics, ML and streaming."""
