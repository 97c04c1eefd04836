"""PySpark ETL, reporting, data quality checks, streaming and models for marketplace order data."""

__version__ = "0.1.0"
