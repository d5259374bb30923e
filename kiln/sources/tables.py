"""Reading the raw tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.schemas import BRONZE


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<name>.parquet``, read with its
    declared schema (no inference)."""
    return spark.read.schema(BRONZE[name]).parquet(table_path(source_dir, name))


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six raw CRM/ERP tables of a source folder."""
    return {name: read_raw(spark, source_dir, name) for name in BRONZE}
