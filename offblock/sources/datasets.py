"""Readers for datasets, which store each input table as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.facts import with_delays
from offblock.operators.receipts import Uploads
from offblock.schemas import FLIGHT_LEGS, FLIGHT_UPLOADS, UPLOAD_LINES, Table
from offblock.scratch import new_folder
from offblock.sources.uploads import parse_archived_uploads, write_upload_files


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical flight legs and add the departure and arrival delay columns."""
    return with_delays(read_table(spark, data_dir, FLIGHT_LEGS))


def read_archived_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read and parse the archive of uploaded files."""
    register = read_table(spark, data_dir, FLIGHT_UPLOADS)
    return parse_archived_uploads(register, read_table(spark, data_dir, UPLOAD_LINES))


def restore_upload_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived uploads as CSV files to a scratch directory and return its path."""
    output_dir = new_folder(spark, "uploads")
    write_upload_files(read_table(spark, data_dir, UPLOAD_LINES), output_dir)
    return output_dir
