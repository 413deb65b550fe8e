"""DuckDB reference queries for each streaming job's output after it consumes a full dataset."""

from offblock.functions.sql import (
    CSV_TABLES,
    DELAY_STATS,
    EXCEEDS_INT,
    FLIGHT,
    INT_DELAYS,
    KEY,
    LATEST_RECORDS,
    LEGS,
    RECORDS,
    TIMES,
    airport_kpi,
    latest_per_leg,
    with_delays,
    exclude_rejected_batches,
)
from offblock.monitoring.sql import REQUEST_EVENTS

STREAM_INGEST_FILES = f"""
WITH {CSV_TABLES},
listed AS {with_delays("lines_of_good_files JOIN flight_uploads USING (upload_id)")},
accepted AS {exclude_rejected_batches("listed", "upload_id", EXCEEDS_INT)}
SELECT {KEY}, {TIMES}, {INT_DELAYS}, upload_id
FROM {latest_per_leg("accepted", "received_at DESC, upload_id DESC")}"""

STREAM_UPSERT_FACT = f"""
WITH everything AS (SELECT * FROM {RECORDS} UNION ALL BY NAME SELECT * FROM {LEGS})
SELECT {KEY}, {TIMES}, dep_delay_min, arr_delay_min, id AS source_id
FROM {latest_per_leg("everything", "id DESC NULLS LAST")}"""

STREAM_ROUTE_KPI = f"""
SELECT flight_date, origin, destination, count(*)::INT AS flights, {DELAY_STATS}
FROM {LATEST_RECORDS} GROUP BY flight_date, origin, destination"""

STREAM_AIRPORT_KPI = f"SELECT * FROM {airport_kpi(LATEST_RECORDS)}"

STREAM_DEPARTURE_BOARD = f"""
SELECT origin AS airport,
       time_bucket(INTERVAL 30 MINUTE, actual_dep_ts) - to_minutes(earlier) AS window_start,
       count(*) AS departures, count(*) FILTER (delay > 15) AS late_departures
FROM {LATEST_RECORDS}, (VALUES (0), (30)) AS starts(earlier)
WHERE actual_dep_ts IS NOT NULL GROUP BY ALL"""

STREAM_DROP_RESENDS = f"SELECT DISTINCT {FLIGHT} FROM staged_batches"

STREAM_LATE_ALERTS = f"""
SELECT {KEY}, min(id) FILTER (delay > 15) AS first_late_id, max(delay) AS worst_delay_min,
       arg_max(delay, id) <= 15 AS withdrawn
FROM {RECORDS} GROUP BY {KEY} HAVING worst_delay_min > 15"""

STREAM_LOAD_VOLUME = """
SELECT time_bucket(INTERVAL 6 HOUR, created_at) AS window_start, airline, count(*) AS records,
       count(*) - count(actual_dep_ts) AS without_departure,
       count(*) FILTER (created_at::DATE - flight_date >= 2) AS late_records
FROM staged_batches WHERE created_at IS NOT NULL GROUP BY ALL"""

STREAM_REQUEST_PAIRS = f"""
SELECT request_key, min(logged_at) FILTER (starts_with(message, 'request_start')) AS started_at,
       min(logged_at) FILTER (starts_with(message, 'request_end')) AS ended_at,
       CASE WHEN ended_at IS NULL THEN 'no_end' WHEN started_at IS NULL THEN 'no_start'
            ELSE 'complete'
       END AS pairing
FROM {REQUEST_EVENTS} WHERE request_key IS NOT NULL
GROUP BY request_key HAVING coalesce(started_at, ended_at) IS NOT NULL"""
