"""DuckDB reference queries that compute the expected audit results from a dataset's tables."""

from string import ascii_lowercase, ascii_uppercase

from offblock.functions.sql import (
    CSV_TABLES,
    EXCEEDS_DECIMAL,
    EXCEEDS_INT,
    KEY,
    LATEST_RECORDS,
    LEGS,
    RECORDS,
    TIMES,
    airport_kpi,
    count_if,
    latest_per_leg,
    percentage,
    route_stats,
    upsert_batch,
    with_delays,
)


def _normalize_code(code: str) -> str:
    return (
        f"""translate(trim({code}, ' "'), '{ascii_lowercase}', '{ascii_uppercase}')"""
    )


CSV_LINE_ERRORS = f"""
WITH {CSV_TABLES}
SELECT upload_id, line_no, field_count, faulty_field AS field_no, error
FROM parsed_lines WHERE error IS NOT NULL"""

CSV_FIELD_PROFILE = f"""
WITH {CSV_TABLES}
SELECT upload_id, field_no, count(*) AS data_lines, count(*) - count(text) AS missing_values,
       count(*) FILTER (trim(text, ' ') = '') AS empty_values,
       count(fault) FILTER (trim(text, ' ') <> '') AS invalid_values,
       count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM fields GROUP BY upload_id, field_no"""

RESENT_UPLOADS = f"""
WITH {CSV_TABLES},
contents AS (SELECT upload_id, list(line ORDER BY line) AS content FROM data_lines GROUP BY ALL)
SELECT upload_id, len(content) AS data_lines,
       first(upload_id) OVER (PARTITION BY content ORDER BY received_at, upload_id)
           AS first_upload_id,
       first_upload_id <> upload_id AS is_resend
FROM contents JOIN flight_uploads USING (upload_id)"""

CHECK_UNIQUE_LEGS = f"""
SELECT batch_id, {KEY}, count(*) AS copies, count(DISTINCT [{TIMES}]) AS variants
FROM staged_batches GROUP BY batch_id, {KEY} HAVING copies > 1"""

CHECK_KPI_KEYS = f"""
SELECT flight_date, origin, destination, origin || '-' || destination AS route, count(*) AS legs,
       count(*) OVER (PARTITION BY flight_date, route) AS pairs
FROM (SELECT {KEY} FROM flight_legs UNION SELECT {KEY} FROM staged_batches)
GROUP BY flight_date, origin, destination QUALIFY pairs > 1"""

CHECK_NUMERIC_RANGE = f"""
SELECT id, batch_id, dep_delay_min, arr_delay_min,
       CASE WHEN {EXCEEDS_INT} THEN 'fact' WHEN abs(delay) >= 100000000 THEN 'kpi' END AS breaks
FROM {RECORDS} WHERE breaks IS NOT NULL"""

CHECK_ARCHIVED_BATCHES = f"""
SELECT batch_id, if(max(copies) > 1, 'repeated_key', 'out_of_range') AS reason,
       count(*) AS faulty_legs
FROM (
    SELECT batch_id, count(*) AS copies FROM {RECORDS}
    GROUP BY batch_id, {KEY} HAVING copies > 1 OR bool_or({EXCEEDS_INT}))
GROUP BY batch_id"""

TRANSFORM_DRY_RUN = f"""
WITH merged AS {upsert_batch("stg_flights")},
checked(table_name, row_key, is_long, is_huge) AS (
    SELECT 'fact_flight_leg', [flight_date::VARCHAR, airline, flight_num, origin, destination],
           greatest(length(airline), length(flight_num)) > 10
               OR greatest(length(origin), length(destination)) > 5,
           {EXCEEDS_INT}
    FROM {with_delays("stg_flights")}
    UNION ALL
    SELECT 'kpi_delay_by_route_day', [flight_date::VARCHAR, route], false, {EXCEEDS_DECIMAL}
    FROM {route_stats("merged")}
    UNION ALL
    SELECT 'kpi_on_time_by_airport_day', [flight_date::VARCHAR, airport], false, false
    FROM {airport_kpi("merged")})
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
       coalesce(sum(n) FILTER (list_count(row_key) < len(row_key)), 0)::BIGINT AS null_key,
       coalesce(sum(long_rows), 0)::BIGINT AS too_long,
       coalesce(sum(huge_rows), 0)::BIGINT AS out_of_range, count(*) FILTER (n > 1) AS repeated_key
FROM (VALUES ('fact_flight_leg'), ('kpi_delay_by_route_day'), ('kpi_on_time_by_airport_day'))
    AS published(table_name)
LEFT JOIN (
    SELECT table_name, row_key, count(*) AS n, count(*) FILTER (is_long) AS long_rows,
           count(*) FILTER (is_huge) AS huge_rows
    FROM checked GROUP BY ALL
) USING (table_name)
GROUP BY table_name"""

UPSERT_CHANGE_REPORT = f"""
SELECT id,
       CASE WHEN old.times IS NULL THEN 'insert'
            WHEN old.times IS NOT DISTINCT FROM new.times THEN 'unchanged'
            ELSE 'update'
       END AS effect,
       old.dep_delay_min AS old_dep_delay_min, new.dep_delay_min AS new_dep_delay_min,
       len([i FOR i IN [1, 2, 3, 4] IF old.times[i] IS NOT NULL AND new.times[i] IS NULL])::INT
           AS times_erased
FROM (SELECT *, [{TIMES}] AS times FROM {with_delays("stg_flights")}) AS new
LEFT JOIN (SELECT *, [{TIMES}] AS times FROM {LEGS}) AS old USING ({KEY})"""

KPI_RESTATEMENTS = f"""
SELECT flight_date, airport, old.flights AS old_flights, new.flights AS new_flights,
       old.on_time_pct AS old_on_time_pct, new.on_time_pct AS new_on_time_pct
FROM {airport_kpi(LEGS)} AS old
JOIN {airport_kpi(upsert_batch(latest_per_leg("stg_flights")))} AS new USING (flight_date, airport)
WHERE old.flights <> new.flights OR old.on_time_pct <> new.on_time_pct"""

RECONCILE_ARCHIVE_WITH_FACTS = f"""
SELECT flight_date, count(*) - count(archived) AS only_in_facts,
       count(*) - count(kept) AS only_in_archive,
       count(*) FILTER (kept IS NOT DISTINCT FROM archived) AS agreeing,
       count(*) - only_in_facts - only_in_archive - agreeing AS differing
FROM (SELECT {KEY}, [{TIMES}] AS kept FROM flight_legs)
FULL JOIN (SELECT {KEY}, [{TIMES}] AS archived FROM {LATEST_RECORDS}) USING ({KEY})
GROUP BY flight_date"""

LEG_VERSION_HISTORY = f"""
WITH starts AS (
    SELECT * FROM staged_batches
    QUALIFY [{TIMES}] IS DISTINCT FROM lag([{TIMES}]) OVER (PARTITION BY {KEY} ORDER BY id))
SELECT id, {KEY}, {TIMES}, (row_number() OVER leg)::INT AS version_no, created_at AS valid_from,
       lead(created_at) OVER leg AS valid_to, lead(id) OVER leg IS NULL AS is_current
FROM starts WINDOW leg AS (PARTITION BY {KEY} ORDER BY id)"""

KPI_AS_OF_DAY_END = f"""
WITH in_time AS (SELECT * FROM {RECORDS} WHERE created_at < flight_date + INTERVAL 1 DAY)
SELECT flight_date, airport, coalesce(day_end.flights, 0)::BIGINT AS day_end_flights,
       day_end.on_time_pct AS day_end_on_time_pct,
       final.flights::BIGINT AS final_flights, final.on_time_pct AS final_on_time_pct
FROM {airport_kpi(LATEST_RECORDS)} AS final
LEFT JOIN {airport_kpi(latest_per_leg("in_time"))} AS day_end USING (flight_date, airport)"""

LATE_DATA_PROFILE = f"""
WITH lagged AS (
    SELECT airline, (created_at::DATE - flight_date)::INT AS lag_days,
           id > min(id) OVER (PARTITION BY {KEY}) AS is_revision
    FROM staged_batches),
counted AS (
    SELECT airline, lag_days, count(*) AS records, count(*) FILTER (is_revision) AS revisions,
           sum(count(*)) OVER (PARTITION BY airline ORDER BY lag_days) AS so_far,
           sum(count(*)) OVER (PARTITION BY airline) AS total
    FROM lagged WHERE lag_days IS NOT NULL GROUP BY airline, lag_days)
SELECT * EXCLUDE (so_far, total), {percentage("so_far", "total")} AS cumulative_pct FROM counted"""

MISSING_AIRLINE_DAYS = f"""
SELECT carrier, flight_date + 1 AS gap_start,
       lead(flight_date) OVER (PARTITION BY carrier ORDER BY flight_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days
FROM (SELECT DISTINCT {_normalize_code("airline")} AS carrier, flight_date FROM flight_legs)
WHERE carrier <> '' QUALIFY gap_days > 0"""

REROUTED_LEGS = f"""
SELECT {KEY}, count(*) OVER departure AS destinations,
       actual_arr_ts IS NULL AND count(actual_arr_ts) OVER departure > 0 AS superseded
FROM flight_legs
WINDOW departure AS (PARTITION BY flight_date, airline, flight_num, origin)
QUALIFY destinations > 1"""

LEG_TIME_ANOMALIES = f"""
SELECT * FROM (
    SELECT {KEY}, unnest([
        if(sched_arr_ts <= sched_dep_ts, 'scheduled_order', NULL),
        if(actual_arr_ts <= actual_dep_ts, 'actual_order', NULL),
        if(actual_arr_ts IS NOT NULL AND actual_dep_ts IS NULL, 'arrival_without_departure', NULL),
        if(abs(sched_dep_ts::DATE - flight_date) >= 2, 'off_service_date', NULL),
        if(abs(epoch_us(actual_dep_ts) - epoch_us(sched_dep_ts)) >= 86400000000,
           'departure_day_off', NULL)
    ]) AS problem
    FROM flight_legs)
WHERE problem IS NOT NULL"""

AIRCRAFT_DOUBLE_BOOKINGS = f"""
SELECT {KEY}, tail_num, actual_dep_ts,
       max(actual_arr_ts) OVER (
           PARTITION BY tail_num ORDER BY actual_dep_ts, {KEY}
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS airborne_until
FROM flight_legs WHERE tail_num <> '' AND actual_arr_ts > actual_dep_ts
QUALIFY actual_dep_ts < airborne_until"""

CODE_SPELLING_VARIANTS = f"""
WITH codes AS (
    SELECT unnest(['airline', 'airport', 'airport', 'tail_num']) AS kind,
           unnest([airline, origin, destination, tail_num]) AS spelling
    FROM flight_legs),
spellings AS (
    SELECT kind, spelling, {_normalize_code("spelling")} AS plain_form, count(*) AS uses
    FROM codes GROUP BY kind, spelling)
SELECT *, first(spelling) OVER (PARTITION BY kind, plain_form ORDER BY uses DESC, spelling)
              AS usual_spelling
FROM spellings WHERE plain_form <> '' QUALIFY count(*) OVER (PARTITION BY kind, plain_form) > 1"""

UNKNOWN_DELAY_BIAS = f"""
SELECT flight_date, origin AS airport, count(*) AS flights,
       count(*) - count(dep_delay_min) AS unknown_flights,
       {percentage(count_if("delay <= 15"), "count(*)")} AS published_pct,
       {percentage(count_if("dep_delay_min <= 15"), "count(dep_delay_min)")} AS known_only_pct,
       {percentage(count_if("dep_delay_min <= 15"), "count(*)")} AS worst_case_pct
FROM {LEGS} GROUP BY flight_date, origin HAVING unknown_flights > 0"""
