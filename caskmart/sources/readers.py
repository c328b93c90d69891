"""Readers for the raw tables, always with their declared schemas.

The files' own schema is compared with the declared one first: a renamed, missing
or retyped column stops the job with its name, where it would read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskmart.sources.schemas import BUILD_RUNS_SCHEMA, DELIVERY_SCHEMA, SOURCE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def checked(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """The Parquet table at `path` with the declared columns, which its files must have."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is missing" if f.name not in found else f"{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}"
             for f in declared if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(declared).parquet(path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines (24 columns)."""
    return checked(spark, path, SOURCE_SCHEMA)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The delivery feed (24 source columns, delivery_id, delivered_at)."""
    return checked(spark, path, DELIVERY_SCHEMA)


def read_build_runs(spark: SparkSession, path: str) -> DataFrame:
    """The build schedule, one row per scheduled run."""
    return checked(spark, path, BUILD_RUNS_SCHEMA)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, table_path(data_dir, "invoice_lines"))


def line_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, "line_deliveries"))


def build_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_build_runs(spark, table_path(data_dir, "build_runs"))
