"""Readers for the marketplace source tables, each stored as a `<table>.parquet` dataset in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions.lifecycle import is_delivered
from orderloom.operators.frames import empty_frame
from orderloom.schema import TEXT, Table


class SourceTables:
    """Reads source tables lazily with their declared schemas, avoiding schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def read_as_loaded(self, table: Table) -> DataFrame:
        """Read the table as a CSV load would, converting empty strings to null and casting to the data lake types."""
        cast_columns = {
            field.name: F.col(field.name).try_cast(field.stored_type)
            for field in table.fields
        }
        return empty_text_as_null(self.read(table)).withColumns(cast_columns)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def delivered_orders(self) -> DataFrame:
        return self.orders.filter(is_delivered())

    @property
    def lines(self) -> DataFrame:
        return self.read(schema.ORDER_ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schema.REVIEWS)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(schema.SELLERS)

    @property
    def translation(self) -> DataFrame:
        return self.read(schema.TRANSLATION)

    @property
    def geolocation(self) -> DataFrame:
        return self.read(schema.GEOLOCATION)

    @property
    def batch_records(self) -> DataFrame:
        return self.read(schema.BATCH_RECORDS)


def empty_text_as_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.nullif(F.col(name), F.lit(""))
            for name, dtype in df.dtypes
            if dtype == TEXT
        }
    )


def empty_table_frame(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's data lake schema."""
    return empty_frame(
        spark, ", ".join(f"{field.name} {field.stored_type}" for field in table.fields)
    )
