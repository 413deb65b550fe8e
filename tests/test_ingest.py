"""Tests for loading CSV files from disk into staging. The malformed files are synthetic."""

import gzip
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import count, count_distinct

from offblock.operators.csv_lines import EMPTY_TIMES_ALLOWED, FREE_FORM
from offblock.operators.receipts import RECEIPTS
from offblock.plans import queries
from offblock.plans.ingest import (
    QUARANTINE,
    stage_uploads,
    stage_uploads_in_turn,
    stage_valid_lines,
)
from offblock.schemas import FLIGHT_COLUMNS, FLIGHT_LEGS, STAGING, UPLOAD_LINES
from offblock.sources.uploads import read_uploads, write_upload_files
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    csv_line,
    make_dataframe,
    leg,
    values,
    write_csv,
)

VALID_CSV_LINE = csv_line(leg())


def test_each_file_is_validated_independently(spark, warehouse, tmp_path):
    files = {
        "zero bytes.csv": ("", "empty_file", 0),
        "_under score.csv": (f"{CSV_HEADER}\n{VALID_CSV_LINE}", "hidden_name", 0),
        ".dot 100%.csv": (f"{CSV_HEADER}\n{VALID_CSV_LINE}", "hidden_name", 0),
        "header.csv": (f"{CSV_HEADER}\n", "no_data_rows", 0),
        "blank.csv": (f"{CSV_HEADER}\n  \n\n", "no_data_rows", 0),
        "crlf.csv": (
            f"{CSV_HEADER}\r\n{VALID_CSV_LINE}\r\n\r\n{VALID_CSV_LINE}",
            None,
            2,
        ),
        "lone-cr.csv": (f"{CSV_HEADER}\n{VALID_CSV_LINE}\r{VALID_CSV_LINE}", None, 1),
        "no-header.csv": (f"{VALID_CSV_LINE}\n{VALID_CSV_LINE}", None, 1),
        "blank-first.csv": (f"\n{VALID_CSV_LINE}", None, 1),
        "displaced.csv": (f"\n{CSV_HEADER}\n{VALID_CSV_LINE}", "bad_line", 0),
        "short.csv": (
            f"{CSV_HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE.rpartition(',')[0]}",
            "bad_line",
            0,
        ),
        "Über 100%+.csv": (f"\ufeff{CSV_HEADER}\n{VALID_CSV_LINE},extra", None, 1),
    }
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "_SUCCESS").touch()
    for name, (content, _, _) in files.items():
        (inbox / name).write_bytes(content.encode())

    stage_uploads(warehouse, read_uploads(spark, str(inbox)))

    receipts = (
        warehouse.read(RECEIPTS).select("file_name", "reason", "rows_loaded").collect()
    )
    assert sorted(receipts) == sorted(
        (name, *expected) for name, (_, *expected) in files.items()
    )
    assert warehouse.read(STAGING).count() == 6


def test_staging_preserves_values_and_adds_audit_columns(spark, warehouse, tmp_path):
    flights = [
        leg("007", 0.25, airline='"zz"', origin=" ÅRØ", tail_num=""),
        leg(),
        leg(),
    ]
    stage_uploads(
        warehouse, read_uploads(spark, write_csv(tmp_path / "a.csv", *flights))
    )

    staged = warehouse.read(STAGING)
    assert_same_rows(
        staged.select(*FLIGHT_COLUMNS), make_dataframe(spark, FLIGHT_LEGS, flights)
    )
    assert staged.agg(count_distinct("id"), count("created_at")).first() == (3, 3)


def test_load_overwrites_staging_unless_rejected(spark, warehouse, tmp_path):
    def stage_file(name, *flights):
        stage_uploads(
            warehouse, read_uploads(spark, write_csv(tmp_path / name, *flights))
        )
        return values(warehouse.read(STAGING), "flight_num")

    assert stage_file("first.csv", leg(1), leg(2)) == [("1",), ("2",)]
    assert stage_file("second.csv", leg(3)) == [("3",)]
    assert stage_file("bad.csv", leg(4), leg(5, delay=None)) == [("3",)]


def test_sequential_load_keeps_last_accepted_file(spark, warehouse, tmp_path):
    uploads = {"b.csv": leg(1), "a.csv": leg(2), "c.csv": leg(3, origin="TOOLONG")}
    for mtime, (name, flight) in enumerate(uploads.items()):
        os.utime(write_csv(tmp_path / "inbox" / name, flight), (mtime, mtime))
    stage_uploads_in_turn(warehouse, read_uploads(spark, f"{tmp_path}/inbox/*.csv"))
    assert values(warehouse.read(STAGING), "flight_num") == [("2",)]


def test_file_split_across_partitions_skips_only_first_line(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    (tmp_path / "long.csv").write_text("\n".join(csv_line(leg(n)) for n in range(200)))
    stage_uploads(warehouse, read_uploads(spark, str(tmp_path / "long.csv")))
    flight_nums = values(warehouse.read(STAGING), "flight_num")
    assert sorted(int(flight_num) for (flight_num,) in flight_nums) == list(
        range(1, 200)
    )


def test_loads_compressed_file_with_invalid_utf8(spark, warehouse, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{VALID_CSV_LINE}".encode() + b"\xff")
    )
    stage_uploads(warehouse, read_uploads(spark, [str(tmp_path / "a.csv.gz")]))
    assert values(warehouse.read(STAGING), "tail_num") == [("T1\ufffd",)]


def test_stages_valid_lines_and_quarantines_invalid_lines(spark, warehouse, tmp_path):
    invalid_legs = [
        leg(3, destination="TOOLONG"),
        leg(4, flight_date=""),
        leg(5, sched_arr_ts="soon"),
    ]
    path = write_csv(tmp_path / "a.csv", leg(1), leg(2, delay=None), *invalid_legs)

    counts = stage_valid_lines(
        warehouse, read_uploads(spark, path, EMPTY_TIMES_ALLOWED)
    )

    assert values(counts, "file_name", "loaded", "quarantined") == [("a.csv", "2", "3")]
    staged = values(warehouse.read(STAGING), "flight_num", "actual_dep_ts")
    assert staged == [("1", "2026-02-01 08:00:00"), ("2", None)]
    assert values(warehouse.read(QUARANTINE), "field_no", "reason", "line_text") == [
        ("1", "empty_value", csv_line(invalid_legs[1])),
        ("5", "too_long", csv_line(invalid_legs[0])),
        ("8", "bad_time", csv_line(invalid_legs[2])),
    ]


def test_free_form_date_formats_round_trip(spark, warehouse, tmp_path, small_dataset):
    source_rows = (
        pq.read_table(f"{small_dataset}/flight_legs.parquet").drop_null().to_pylist()
    )
    flights = [{**flight, "tail_num": "T1"} for flight in source_rows]
    date_formats = ["%m/%d/%Y", "%Y%m%d", "%d-%b-%Y", "%a %B %d %y", "%Y.%j"]
    reformatted = []
    for index, flight in enumerate(flights):
        date_fmt = date_formats[index % len(date_formats)]
        timestamps = {
            k: f"{v:{date_fmt} %I:%M:%S.%f %p}"
            for k, v in flight.items()
            if k.endswith("_ts")
        }
        reformatted.append(
            {
                **flight,
                **timestamps,
                "flight_date": f"{flight['flight_date']:{date_fmt}}",
            }
        )

    path = write_csv(tmp_path / "a.csv", *reformatted)
    stage_uploads(warehouse, read_uploads(spark, path, FREE_FORM))

    staged = warehouse.read(STAGING).select(*FLIGHT_COLUMNS)
    assert_same_rows(staged, make_dataframe(spark, FLIGHT_LEGS, flights))


def test_free_form_ingest_returns_superset_of_strict_ingest(spark, awkward_dataset):
    strict_rows = Counter(values(queries.ingest_flights(spark, awkward_dataset)))
    assert (
        Counter(values(queries.ingest_free_form_dates(spark, awkward_dataset)))
        > strict_rows
    )


def test_uploads_are_written_as_single_file_or_parts_with_headers(spark, tmp_path):
    lines_by_upload = {
        1: [CSV_HEADER, " a\r", "", "b"],
        2: [CSV_HEADER, *map(str, range(100))],
    }
    rows = [
        {"upload_id": upload_id, "line_no": index**9, "line_text": text}
        for upload_id, upload_lines in lines_by_upload.items()
        for index, text in enumerate(upload_lines)
    ]
    archive = make_dataframe(spark, UPLOAD_LINES, rows[::-1])
    write_upload_files(archive, f"{tmp_path}/out", lines_per_part=30)

    (single_file,) = tmp_path.glob("out/upload_id=1/*/part-*")
    assert single_file.read_bytes().decode() == "\n".join(lines_by_upload[1]) + "\n"
    parts = [
        path.read_text().splitlines()
        for path in tmp_path.glob("out/upload_id=2/*/part-*")
    ]
    assert [part[0] for part in parts] == [CSV_HEADER] * 4
    assert sorted(line for part in parts for line in part[1:]) == sorted(
        lines_by_upload[2][1:]
    )
