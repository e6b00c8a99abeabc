"""Readers for the raw input tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.schemas import RAW_TABLES


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table (`<data_dir>/<name>.parquet`) with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fixture_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "fixture_feed")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "fetch_log")


def league_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "league_directory")


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "sheet_lines")
