"""Read and write tables as JSON Lines: one object per row, with fields in column order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json

from offblock.schemas import Table

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``json_text`` column, in the same format as ``write_json_lines``."""
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("json_text"))


def write_json_lines(df: DataFrame, output_dir: str) -> None:
    """Write UTF-8 JSON Lines files to ``output_dir``, which must not exist yet."""
    df.write.options(**_JSON_OPTIONS).json(output_dir, encoding="UTF-8", lineSep="\n")


def read_json_lines(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Parse JSON Lines files with the table's schema, keeping each raw line in ``json_text``."""
    lines = spark.read.text(input_dir, lineSep="\n")
    parsed = lines.select(
        from_json("value", table.ddl, _JSON_OPTIONS).alias("row"), "value"
    )
    return parsed.select("row.*", col("value").alias("json_text"))
