"""DuckDB reference queries that compute each batch job's expected output from a dataset."""

from offblock.functions.sql import (
    CSV_TABLES,
    EXCEEDS_DECIMAL,
    EXCEEDS_INT,
    FLIGHT,
    INT_DELAYS,
    KEY,
    LEGS,
    RECORDS,
    TIMES,
    airport_kpi,
    latest_per_leg,
    route_stats,
    upsert_batch,
    with_delays,
    exclude_rejected_batches,
)
from offblock.quality.sql import CODE_SPELLING_VARIANTS


def _route_constraints_hold(facts: str) -> str:
    return f"""NOT EXISTS (
        SELECT 1 FROM {route_stats(facts)} GROUP BY flight_date, route
        HAVING count(*) > 1 OR bool_or({EXCEEDS_DECIMAL}))"""


def _fact_constraints_hold(facts: str) -> str:
    return f"""NOT EXISTS (
        SELECT 1 FROM {facts} GROUP BY {KEY} HAVING count(*) > 1 OR bool_or({EXCEEDS_INT}))"""


def _route_kpi(facts: str) -> str:
    """Build the route KPI subquery for ``facts``. It returns no rows if a constraint fails."""
    return f"""(
        SELECT flight_date, route, flights,
               try_cast(avg_dep_delay_min AS DECIMAL(10,2)) AS avg_dep_delay_min,
               try_cast(p90_dep_delay_min AS DECIMAL(10,2)) AS p90_dep_delay_min
        FROM {route_stats(facts)} WHERE {_route_constraints_hold(facts)})"""


def _transform_ctes(batch: str) -> str:
    """Build CTEs for a batch's transform: its status in ``run.ok`` and the resulting ``facts``."""
    return f"""
    merged AS MATERIALIZED {upsert_batch(batch)},
    run AS MATERIALIZED (SELECT {_fact_constraints_hold("merged")} AND {_route_constraints_hold("merged")} AS ok),
    facts AS MATERIALIZED (
        SELECT {KEY}, dep_delay_min, delay FROM merged, run WHERE ok
        UNION ALL
        SELECT {KEY}, dep_delay_min, delay FROM {LEGS}, run WHERE NOT ok)"""


INGEST_FLIGHTS = f"WITH {CSV_TABLES} SELECT {FLIGHT} FROM lines_of_good_files"

INGEST_WITH_QUARANTINE = f"""
WITH {CSV_TABLES} SELECT upload_id, {FLIGHT} FROM parsed_lines WHERE is_usable"""

STAGING_REPLACE = f"""
WITH {CSV_TABLES}
SELECT {FLIGHT} FROM lines_of_good_files JOIN flight_uploads USING (upload_id)
QUALIFY rank() OVER (ORDER BY received_at DESC, upload_id DESC) = 1"""

LOAD_RECEIPTS = f"""
WITH {CSV_TABLES},
judged AS (
    SELECT upload_id, file_name, count(line_no) AS lines,
           CASE WHEN upload_id NOT IN (SELECT upload_id FROM upload_lines) THEN 'empty_file'
                WHEN lines = 0 THEN 'no_data_rows'
                WHEN count(error) > 0 THEN 'bad_line'
           END AS reason
    FROM flight_uploads LEFT JOIN parsed_lines USING (upload_id) GROUP BY upload_id, file_name)
SELECT upload_id, file_name, if(reason IS NULL, 'OK', 'REJECTED') AS status, reason,
       if(reason IS NULL, lines, 0) AS rows_loaded
FROM judged"""

INIT_TABLES = f"""
SELECT table_name, replace(column_names, ' ', '') AS column_names,
       if(table_name = 'stg_flights', (SELECT count(*) FROM stg_flights), 0) AS table_rows
FROM (VALUES
    ('stg_flights', 'id, {FLIGHT}, created_at'),
    ('fact_flight_leg', '{KEY}, {TIMES}, dep_delay_min, arr_delay_min'),
    ('kpi_delay_by_route_day', 'flight_date, route, flights, avg_dep_delay_min, p90_dep_delay_min'),
    ('kpi_on_time_by_airport_day', 'flight_date, airport, flights, on_time_pct')
) AS declared(table_name, column_names)"""

REFRESH_FACT = f"""
WITH merged AS {upsert_batch("stg_flights")},
facts AS MATERIALIZED (
    SELECT * FROM merged WHERE {_fact_constraints_hold("merged")}
    UNION ALL BY NAME
    SELECT * FROM {LEGS} WHERE NOT ({_fact_constraints_hold("merged")}))
SELECT {KEY}, {TIMES}, {INT_DELAYS} FROM facts"""

KPI_DELAY_BY_ROUTE_DAY = f"SELECT * FROM {_route_kpi(LEGS)}"

KPI_ON_TIME_BY_AIRPORT_DAY = f"SELECT * FROM {airport_kpi(LEGS)}"

RUN_TRANSFORM = f"""
WITH {_transform_ctes("stg_flights")},
steps(step, written, stored, total) AS (
    SELECT 'refresh_fact', (SELECT count(*) FROM stg_flights), count(*), sum(delay)::DECIMAL(24,2)
    FROM facts
    UNION ALL
    SELECT 'kpi_delay_by_route_day', count(*), count(*), sum(avg_dep_delay_min)
    FROM {_route_kpi("facts")}
    UNION ALL
    SELECT 'kpi_on_time_by_airport_day', count(*), count(*), sum(on_time_pct)
    FROM {airport_kpi("facts")})
SELECT step, if(ok, written, NULL) AS rows_written, if(ok, stored, NULL) AS table_rows,
       if(ok, coalesce(total, 0), NULL)::DECIMAL(24,2) AS control_total, if(ok, 0, 1) AS exit_code
FROM steps, run"""

INCREMENTAL_KPI_REFRESH = f"""
WITH {_transform_ctes("stg_flights")}
SELECT kpi.*, ok AND flight_date IN (SELECT flight_date FROM stg_flights) AS refreshed
FROM {_route_kpi("facts")} AS kpi, run"""

TRANSFORM_RESTART = f"""
WITH {_transform_ctes("stg_flights")}
SELECT final.*, at_stop.flights AS flights_at_stop
FROM {airport_kpi("facts")} AS final
LEFT JOIN {airport_kpi(LEGS)} AS at_stop USING (flight_date, airport)"""

TRANSFORM_ROLLBACK = f"""
WITH {_transform_ctes(latest_per_leg("staged_batches"))}
SELECT flight_date, count(*) AS fact_rows,
       if({_route_constraints_hold("facts")}, count(DISTINCT (origin, destination)), 0) AS route_rows,
       count(DISTINCT origin) AS airport_rows, sum(delay)::BIGINT AS dep_delay_total,
       if(ok, 0, 1) AS exit_code
FROM facts, run GROUP BY flight_date, ok"""


def _logged_run_ctes(run_number: int, batch: str) -> str:
    """Build CTEs for one run: the successful step count in ``run<N>`` and the resulting facts."""
    previous_facts = f"facts{run_number - 1}"
    merged = f"merged{run_number}"
    return f"""
    {merged} AS MATERIALIZED {upsert_batch(batch, previous_facts)},
    run{run_number} AS MATERIALIZED (
        SELECT 'run-{run_number}' AS job_run_id,
               if({_fact_constraints_hold(merged)}, if({_route_constraints_hold(merged)}, 3, 1), 0) AS passed,
               [(SELECT count(*) FROM {batch}), (SELECT count(*) FROM {route_stats(merged)}),
                (SELECT count(*) FROM {airport_kpi(merged)})] AS written),
    facts{run_number} AS MATERIALIZED (
        SELECT {KEY}, {TIMES} FROM {merged}, run{run_number} WHERE passed = 3
        UNION ALL
        SELECT {KEY}, {TIMES} FROM {previous_facts}, run{run_number} WHERE passed < 3)"""


TRANSFORM_RUN_LOG = f"""
WITH facts0 AS (FROM flight_legs), {_logged_run_ctes(1, "stg_flights")},
{_logged_run_ctes(2, "staged_batches")}, {_logged_run_ctes(3, latest_per_leg("staged_batches"))},
runs AS (FROM run1 UNION ALL FROM run2 UNION ALL FROM run3),
steps(n, step) AS (
    VALUES (1, 'refresh_fact'), (2, 'kpi_delay_by_route_day'), (3, 'kpi_on_time_by_airport_day')),
lines(job_run_id, place, message, step, rows_written, extra) AS (
    SELECT job_run_id, 0, 'transform_start', NULL, NULL, '' FROM runs
    UNION ALL
    SELECT job_run_id, 2 * n, 'step_start', step, NULL, ',step'
    FROM runs, steps WHERE n <= passed + 1
    UNION ALL
    SELECT job_run_id, 2 * n + 1, 'step_end', step, written[n], ',step,rows,durationMs'
    FROM runs, steps WHERE n <= passed
    UNION ALL
    SELECT job_run_id, 8, if(passed = 3, 'transform_success', 'transform_failed'), NULL, NULL,
           if(passed = 3, '', ',error')
    FROM runs
    UNION ALL
    SELECT job_run_id, 9, 'transform_end', NULL, NULL, ',durationMs' FROM runs)
SELECT job_run_id, (row_number() OVER (PARTITION BY job_run_id ORDER BY place))::INT AS line_no,
       if(message = 'transform_failed', 'ERROR', 'INFO') AS level, 'transform-service' AS logger,
       message, 'transform-service' AS service, 'local' AS env, step, rows_written,
       'timestamp,level,logger,message,service,env,jobRunId' || extra AS members
FROM lines"""


def _canonical_code(column: str, kind: str) -> str:
    return f"""coalesce((SELECT usual_spelling FROM variants
        WHERE kind = '{kind}' AND spelling = leg.{column}), leg.{column}) AS {column}"""


REPAIR_FACT_CODES = f"""
WITH variants AS MATERIALIZED ({CODE_SPELLING_VARIANTS}),
respelled AS (
    SELECT [airline, origin, destination] AS original,
           * REPLACE ({_canonical_code("airline", "airline")}, {_canonical_code("origin", "airport")},
                      {_canonical_code("destination", "airport")})
    FROM {LEGS} AS leg),
repaired AS MATERIALIZED {latest_per_leg("respelled", f"list_count([{TIMES}]) DESC, original")}
SELECT {KEY}, {TIMES}, {INT_DELAYS} FROM repaired WHERE {_route_constraints_hold("repaired")}
UNION ALL
SELECT {KEY}, {TIMES}, {INT_DELAYS} FROM {LEGS} WHERE NOT ({_route_constraints_hold("repaired")})"""

UPLOADS_TO_KPIS = f"""
WITH {CSV_TABLES},
listed AS (SELECT * FROM lines_of_good_files JOIN flight_uploads USING (upload_id)),
accepted AS {exclude_rejected_batches("listed", "upload_id")},
facts AS MATERIALIZED {with_delays(latest_per_leg("accepted", "received_at DESC, upload_id DESC"))}
SELECT * FROM {_route_kpi("facts")} WHERE {_fact_constraints_hold("facts")}"""

REPLAY_BATCHES = f"""
SELECT {KEY}, {TIMES}, {INT_DELAYS}, batch_id
FROM {latest_per_leg(exclude_rejected_batches(RECORDS, "batch_id", EXCEEDS_INT), "batch_id DESC")}"""

DELAY_BY_ROUTE = f"""
SELECT *, (rank() OVER (ORDER BY avg_dep_delay_min DESC))::INT AS place
FROM {_route_kpi(LEGS)} WHERE flight_date = DATE '2026-01-15' ORDER BY place, route"""

ON_TIME_BY_AIRPORT = f"""
SELECT *, (rank() OVER (ORDER BY on_time_pct DESC))::INT AS place
FROM {airport_kpi(LEGS)} WHERE flight_date = DATE '2026-01-15' ORDER BY place, airport"""

ANSWER_KPI_REQUESTS = rf"""
WITH served(endpoint, flight_date, item, value) AS (
    SELECT '/kpis/delay-by-route', flight_date, route, avg_dep_delay_min FROM {_route_kpi(LEGS)}
    UNION ALL
    SELECT '/kpis/on-time-by-airport', flight_date, airport, on_time_pct FROM {airport_kpi(LEGS)}),
answers AS (
    SELECT endpoint, flight_date::VARCHAR AS date_text, count(*) AS size,
           first(item ORDER BY value DESC, item) AS top_item, max(value) AS top_value
    FROM served GROUP BY ALL)
SELECT request_id,
       CASE WHEN endpoint NOT IN ('/kpis/delay-by-route', '/kpis/on-time-by-airport') THEN 404
            WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d')
                 AND year(try_cast(date_text AS DATE)) > 0 THEN 200
            ELSE 400
       END AS status,
       if(status = 200, coalesce(size, 0), NULL) AS answer_rows, top_item, top_value
FROM kpi_requests LEFT JOIN answers USING (endpoint, date_text)"""

JSON_EXPORT = f"""
SELECT 'kpi_delay_by_route_day' AS kpi, flight_date, route AS item,
       concat('{{"flight_date":"', flight_date, '","route":', to_json(route),
              ',"flights":', flights, ',"avg_dep_delay_min":', avg_dep_delay_min,
              ',"p90_dep_delay_min":', p90_dep_delay_min, '}}') AS json_text
FROM {_route_kpi(LEGS)}
UNION ALL
SELECT 'kpi_on_time_by_airport_day', flight_date, airport,
       concat('{{"flight_date":"', flight_date, '","airport":', to_json(airport),
              ',"flights":', flights, ',"on_time_pct":', on_time_pct, '}}')
FROM {airport_kpi(LEGS)}"""

DATE_ROUTE_LAYOUT = f"SELECT {FLIGHT} FROM flight_legs"

JDBC_ROUNDTRIP = f"SELECT id, {FLIGHT}, created_at FROM stg_flights"
