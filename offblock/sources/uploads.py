"""Read uploaded flight CSV files from a file system or from the two archive tables.

On a file system, each file is one upload. A very large upload may instead be a directory named
``upload_id=<number>``, whose files each start with a header and are accepted or rejected together.
"""

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from offblock.functions.temporal import to_utc_ntz
from offblock.functions.text import strip_line
from offblock.operators.csv_lines import (
    STRICT,
    LineFormat,
    data_lines,
    find_headers,
    parse_lines,
)
from offblock.operators.receipts import Uploads
from offblock.scratch import materialize_join_side, materialize, materialize_measuring
from offblock.session import tune_partition_discovery, get_shuffle_partitions
from offblock.sources.filesystem import Folder

# Target lines per part file of an exported upload, with at most one file per shuffle partition.
LINES_PER_PART = 20_000

_UPLOAD_FOLDER_PREFIX = "/upload_id="


def parse_archived_uploads(register: DataFrame, upload_lines: DataFrame) -> Uploads:
    """Parse the uploads archived in the ``flight_uploads`` and ``upload_lines`` tables."""
    headers = find_headers(upload_lines)
    lines = parse_lines(data_lines(upload_lines, headers))
    is_bad = isnotnull("error").cast("int").alias("bad_lines")
    counts = lines.select("upload_id", lit(1).alias("data_lines"), is_bad)
    return Uploads(
        register, counts.union(headers.select("upload_id", lit(0), lit(0))), lines
    )


def read_uploads(
    spark: SparkSession, paths: str | Sequence[str], line_format: LineFormat = STRICT
) -> Uploads:
    """Read uploads from the given files, directories or globs, including empty and hidden files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    with tune_partition_discovery(spark):
        raw_lines = scan_lines(spark.read, paths)
    return parse_files(raw_lines, line_format, _list_input_paths(raw_lines, paths))


def read_unprocessed_uploads(
    spark: SparkSession, inbox: str, receipts: DataFrame
) -> Uploads | None:
    """Read the uploads in ``inbox`` that have no receipt, or return ``None`` if there are none.

    No other files are opened. A file modified since its receipt is treated as a new upload.
    """
    with tune_partition_discovery(spark):
        files = spark.read.format("binaryFile").load(inbox, recursiveFileLookup="true")
    all_uploads = _build_register(
        files.select(*_file_columns()), _list_input_paths(files, [inbox])
    )
    register, upload_ids = materialize_measuring(
        all_uploads.join(receipts, "upload_id", "left_anti"),
        "unanswered",
        collect_list("upload_id"),
    )
    if not upload_ids:
        return None
    # List after building the register, so the scan covers every registered file as more arrive.
    with tune_partition_discovery(spark):
        raw_lines = scan_lines(spark.read, inbox).where(_upload_id().isin(upload_ids))
    return replace(parse_files(raw_lines), register=register)


def _list_input_paths(df: DataFrame, paths: Sequence[str]) -> list[str]:
    """Return the URIs of the input files of ``df``, plus the hidden entries under ``paths``."""
    hidden = (
        entry
        for path in paths
        for entry in Folder(df.sparkSession, path).hidden_paths()
    )
    return df.inputFiles() + [quote(entry, safe=":/=") for entry in hidden]


def _file_columns() -> tuple[Column, Column]:
    modified_at = col("_metadata.file_modification_time").alias("modified_at")
    return col("_metadata.file_path").alias("path"), modified_at


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines from UTF-8 files as a batch or a stream. Spark splits large files across tasks."""
    lines = (
        reader.format("text")
        .options(lineSep="\n", recursiveFileLookup="true")
        .load(paths)
    )
    return lines.select(
        col("value").alias("line_text"),
        *_file_columns(),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
    )


def parse_files(
    raw_lines: DataFrame,
    line_format: LineFormat = STRICT,
    listed_paths: Sequence[str] = (),
) -> Uploads:
    """Parse the output of ``scan_lines``, using ``listed_paths`` to register files with no lines.

    Lines are numbered, parsed and materialized once in a scratch table, so validation and loading
    see identical rows and each reads only the columns it needs. Only bad lines keep their raw text.
    """
    numbered = raw_lines.withColumns(
        {
            "line_id": monotonically_increasing_id(),
            "upload_id": _upload_id(),
            "line_text": strip_line(make_valid_utf8("line_text")),
        }
    )
    parsed = parse_lines(numbered, line_format)
    materialized = materialize(
        parsed.withColumn(
            "line_text", when(col("error").isNotNull(), col("line_text"))
        ),
        "parsed-lines",
    )
    has_text = ~col("line_text").eqNullSafe("")
    header_order = when(col("in_first_block"), col("line_id"))

    def count_excluding_header(condition: Column) -> Column:
        return count_if(condition) - min_by(condition, header_order).cast("int")

    file_stats = materialize_join_side(
        materialized.groupBy("upload_id", "path", "modified_at").agg(
            F.min(header_order).alias("line_id"),
            count_excluding_header(has_text).alias("data_lines"),
            count_excluding_header(has_text & isnotnull("error")).alias("bad_lines"),
        ),
        "files",
    )
    lines = (
        materialized.join(file_stats.select("line_id"), "line_id", "left_anti")
        .where(has_text)
        .drop("line_id", "path", "modified_at", "in_first_block")
    )
    return Uploads(
        _build_register(file_stats, listed_paths), file_stats, lines, skips_hidden=True
    )


def _build_register(files: DataFrame, listed_paths: Sequence[str]) -> DataFrame:
    """Build one row per upload from the files' ``path`` and ``modified_at`` and a path listing."""
    listing = pa.table({"path": pa.array(listed_paths, pa.string())})
    paths = files.unionByName(
        files.sparkSession.createDataFrame(listing), allowMissingColumns=True
    )
    upload_path = regexp_replace(
        "path", rf"\A(.*{_UPLOAD_FOLDER_PREFIX}-?\d+)/.*", "$1"
    )
    encoded_name = substring_index(upload_path, "/", -1)
    # A plus sign is literal in a URI path, so escape it or url_decode would turn it into a space.
    name = url_decode(F.replace(encoded_name, lit("+"), lit("%2B")))
    return (
        paths.groupBy(
            coalesce(_upload_id_from_folder().cast("string"), _canonical_path())
        )
        .agg(F.min("path").alias("path"), F.max("modified_at").alias("modified_at"))
        .select(
            _upload_id().alias("upload_id"),
            name.alias("file_name"),
            to_utc_ntz(col("modified_at")).alias("received_at"),
        )
    )


def _upload_id() -> Column:
    """Return the ID of a file's upload directory, or a hash of its path and modification time."""
    return coalesce(
        _upload_id_from_folder(), xxhash64(_canonical_path(), "modified_at")
    )


def _upload_id_from_folder() -> Column:
    raw_id = substring_index(substring_index("path", _UPLOAD_FOLDER_PREFIX, -1), "/", 1)
    return when(col("path").contains(_UPLOAD_FOLDER_PREFIX), raw_id.try_cast("bigint"))


def _canonical_path() -> Column:
    # Spark formats a path without a host as file:///a in listings but as file:/a in rows.
    return F.replace("path", lit(":///"), lit(":/"))


def write_upload_files(
    upload_lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived uploads as CSV text, with one ``upload_id=<number>`` directory per upload.

    A small upload is restored as its original file. A large one is hash-partitioned into part
    files, each with a copy of the header, so that no single task has to write the whole upload.
    """
    max_parts = lit(get_shuffle_partitions(upload_lines.sparkSession))
    sizes = upload_lines.groupBy("upload_id").agg(
        F.min("line_no").alias("header_no"),
        least(ceil(count("*") / lines_per_part), max_parts).alias("parts"),
    )
    all_parts = sequence(lit(0), col("parts") - 1)
    assigned_part = array(pmod(xxhash64("line_no"), "parts"))
    parts = when(col("line_no") == col("header_no"), all_parts).otherwise(assigned_part)
    (
        upload_lines.join(materialize_join_side(sizes, "upload-sizes"), "upload_id")
        .select("upload_id", explode(parts).alias("part"), "line_no", "line_text")
        .repartition("upload_id", "part")
        .sortWithinPartitions("upload_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("upload_id", "part")
        .text(output_dir, lineSep="\n")
    )
