"""Loading the tables of a data folder: the stored flight table and its lookups.

A data folder holds one Parquet table per name (``flights.parquet``,
``carriers.parquet``, ...). Every loader declares the schema it expects, so a
scan reads only the columns a plan uses and pushes filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources.flights import read_flights

LINES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())]
)
DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, table_path(data_dir, "flights"))


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "flight_lines"))


def metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "metric_lines"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "carriers"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "airports"))


def cancel_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "cancel_reasons"))
