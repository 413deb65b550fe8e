"""DuckDB SQL equivalents of the log analysis queries, run against a dataset's tables."""

from offblock.functions.sql import parse_log_events, mean, p90, to_utc


def _json_integer(field_name: str) -> str:
    return f"""CASE WHEN json_type(event, '{field_name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(event->>'{field_name}' AS BIGINT) END"""


_RUN_EVENTS = f"""(
    SELECT event->>'jobRunId' AS job_run_id, event->>'message' AS message, event->>'step' AS step,
           event->>'timestamp' AS logged, {_json_integer("rows")} AS n, {_json_integer("durationMs")} AS ms
    FROM {parse_log_events("transform_logs")} WHERE job_run_id IS NOT NULL)"""

REQUEST_EVENTS = f"""(
    SELECT event->>'requestId' AS request_key, event->>'path' AS endpoint,
           event->>'correlationId' AS correlation_id, event->>'message' AS message,
           event->>'httpMethod' AS method,
           event->>'@timestamp' AS logged, {to_utc("logged")} AS logged_at
    FROM {parse_log_events("request_logs")} WHERE logged_at IS NOT NULL)"""

STEP_METRICS_FROM_LOGS = f"""
SELECT DISTINCT job_run_id, step, {to_utc("logged")} AS ended_at,
       if(n >= 0, n, NULL) AS rows_written, if(ms >= 0, ms, NULL) AS duration_ms
FROM {_RUN_EVENTS} WHERE message = 'step_end' AND step IS NOT NULL"""

TRANSFORM_RUN_OUTCOMES = f"""
SELECT job_run_id, count(*) FILTER (message = 'transform_start') AS attempts,
       CASE WHEN bool_or(message = 'transform_success') THEN 'succeeded'
            WHEN bool_or(message = 'transform_failed') THEN 'failed'
            ELSE 'unfinished'
       END AS outcome,
       arg_max(step, list_position(
           ['refresh_fact', 'kpi_delay_by_route_day', 'kpi_on_time_by_airport_day'], step
       )) AS furthest_step,
       (sum(ms) FILTER (message = 'transform_end'))::BIGINT AS total_ms
FROM {_RUN_EVENTS} GROUP BY job_run_id"""

REQUEST_LATENCY_BY_DAY = rf"""
WITH ends AS (
    SELECT logged_at::DATE AS log_date, endpoint,
           try_cast(regexp_extract(message, 'status=(\d+)', 1) AS BIGINT) AS status,
           try_cast(regexp_extract(message, 'durationMs=(\d+)', 1) AS BIGINT) AS ms
    FROM {REQUEST_EVENTS}
    WHERE regexp_full_match(message, 'request_end status=\d+ durationMs=\d+'))
SELECT log_date, endpoint, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       {mean("ms")} AS avg_ms, {p90("ms")} AS p90_ms
FROM ends WHERE endpoint IS NOT NULL GROUP BY log_date, endpoint"""

REQUEST_TRACES = rf"""
WITH events AS (
    SELECT *, try_cast(regexp_extract(message, '^request_end status=(\d+) durationMs=\d+$', 1)
                       AS DOUBLE) AS status
    FROM {REQUEST_EVENTS} WHERE correlation_id IS NOT NULL AND request_key IS NOT NULL)
SELECT correlation_id, count(DISTINCT request_key) AS requests,
       count(DISTINCT request_key) FILTER (status >= 400) AS failed_requests,
       requests - count(DISTINCT request_key) FILTER (status IS NOT NULL) AS unfinished_requests,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM events GROUP BY correlation_id"""

OVERWRITTEN_UPLOADS = f"""
WITH uploads AS (
    SELECT request_key, min(logged_at) AS loaded_at FROM {REQUEST_EVENTS}
    WHERE request_key IS NOT NULL AND endpoint = '/ingest/flights' AND method = 'POST'
        AND starts_with(message, 'request_end status=200 ')
    GROUP BY request_key),
events AS (SELECT job_run_id, message, {to_utc("logged")} AS logged_at FROM {_RUN_EVENTS}),
successes AS (
    SELECT job_run_id, min(logged_at) AS published_at FROM events
    WHERE message = 'transform_success' GROUP BY job_run_id),
runs AS (
    SELECT job_run_id, published_at, max(logged_at) AS read_at
    FROM events JOIN successes USING (job_run_id)
    WHERE message = 'transform_start' AND logged_at <= published_at GROUP BY ALL),
taken AS (
    SELECT request_key, published_at, job_run_id FROM runs JOIN uploads ON loaded_at <= read_at
    QUALIFY row_number()
        OVER (PARTITION BY job_run_id ORDER BY loaded_at DESC, request_key DESC) = 1)
SELECT request_key, loaded_at,
       CASE WHEN job_run_id IS NOT NULL THEN 'published'
            WHEN rank() OVER (ORDER BY loaded_at DESC, request_key DESC) = 1 THEN 'waiting'
            ELSE 'overwritten'
       END AS fate,
       published_at, job_run_id
FROM uploads LEFT JOIN taken USING (request_key)
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY published_at, job_run_id) = 1"""
