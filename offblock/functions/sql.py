"""DuckDB SQL fragments for the shared business rules.

Each package's ``sql`` module uses these to build reference queries, written for clarity rather
than scale. The tests compare the output of the Spark jobs against those queries.
"""

KEY = "flight_date, airline, flight_num, origin, destination"
TIMES = "sched_dep_ts, actual_dep_ts, sched_arr_ts, actual_arr_ts"
FLIGHT = f"{KEY}, {TIMES}, tail_num"


def minutes(start: str, end: str) -> str:
    """Return SQL for the minutes between two timestamps, rounded half away from zero."""
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(sign({micros}) * ((abs({micros}) + 30000000) // 60000000))::BIGINT"


def ratio(total: str, count: str, precision: int = 18) -> str:
    """Return SQL for a two-decimal ratio, rounded half away from zero; null if ``count`` is 0."""
    total = f"({total})::HUGEINT"
    count = f"nullif({count}, 0)"
    hundredths = f"sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count}))"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL({precision},2)"


def percentage(part: str, total: str) -> str:
    """Return SQL for a percentage, to two decimal places."""
    return ratio(f"100 * ({part})", total, 5)


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition`` per group."""
    return f"count(*) FILTER ({condition})"


def mean(value: str) -> str:
    """Return SQL for the mean per group, to two decimal places."""
    return ratio(f"sum({value})", "count(*)")


def p90(value: str) -> str:
    """Return SQL for the interpolated 90th percentile per group, to two decimal places."""
    return f"quantile_cont({value}, 0.9)::DECIMAL(18,2)"


ON_TIME_PCT = percentage(count_if("delay <= 15"), "count(*)")
DELAY_STATS = (
    f"{mean('delay')} AS avg_dep_delay_min, {p90('delay')} AS p90_dep_delay_min"
)
EXCEEDS_INT = """coalesce(dep_delay_min NOT BETWEEN -2147483648 AND 2147483647
    OR arr_delay_min NOT BETWEEN -2147483648 AND 2147483647, false)"""
EXCEEDS_DECIMAL = "greatest(abs(avg_dep_delay_min), abs(p90_dep_delay_min)) >= 1e8"
INT_DELAYS = "dep_delay_min::INT AS dep_delay_min, arr_delay_min::INT AS arr_delay_min"


def with_delays(legs: str) -> str:
    """Return SQL that adds both delay columns, plus ``delay`` (departure delay, or 0 if null)."""
    return f"""(
        SELECT *, {minutes("sched_dep_ts", "actual_dep_ts")} AS dep_delay_min,
               {minutes("sched_arr_ts", "actual_arr_ts")} AS arr_delay_min,
               coalesce(dep_delay_min, 0) AS delay
        FROM {legs})"""


def latest_per_leg(records: str, order_by: str = "id DESC") -> str:
    """Return SQL that deduplicates by leg key, keeping the first record by ``order_by``."""
    return f"""(
        SELECT * FROM {records}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1)"""


def upsert_batch(batch: str, target: str = "flight_legs") -> str:
    """Return SQL for the result of upserting ``batch`` into ``target``, with delay columns."""
    return with_delays(f"""(
        SELECT {KEY}, {TIMES} FROM {batch}
        UNION ALL
        SELECT {KEY}, {TIMES} FROM {target} ANTI JOIN {batch} USING ({KEY}))""")


def route_stats(facts: str) -> str:
    """Return SQL that aggregates ``facts`` into daily route KPIs, without constraint checks."""
    return f"""(
        SELECT flight_date, origin || '-' || destination AS route, count(*)::INT AS flights,
               {DELAY_STATS}
        FROM {facts} GROUP BY flight_date, origin, destination)"""


def airport_kpi(facts: str) -> str:
    """Return SQL that aggregates ``facts`` into daily airport KPIs."""
    return f"""(
        SELECT flight_date, origin AS airport, count(*)::INT AS flights,
               {ON_TIME_PCT} AS on_time_pct
        FROM {facts} GROUP BY flight_date, origin)"""


LEGS = with_delays("flight_legs")
RECORDS = with_delays("staged_batches")
LATEST_RECORDS = latest_per_leg(RECORDS)

# CTEs for data_lines, their fields, and parsed_lines with the ten typed columns and the error.
CSV_TABLES = r"""
data_lines AS (
    SELECT upload_id, line_no,
           regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM upload_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY upload_id) AND line <> ''),
fields AS (
    SELECT upload_id, line_no, field_no::INT AS field_no,
           len(string_split(line, ','))::INT AS field_count,
           string_split(line, ',')[field_no] AS text,
           [NULL, 10, 10, 5, 5, NULL, NULL, NULL, NULL, 20][field_no] AS text_limit,
           CASE WHEN text_limit IS NOT NULL THEN left(text, text_limit)
                WHEN field_no = 1 THEN regexp_extract(text, '^ *(\d{4}-\d\d-\d\d) *$', 1)
                ELSE regexp_extract(text, '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}'
                                          || '(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$', 1)
           END AS value,
           CASE WHEN text IS NULL THEN 'too_few_fields'
                WHEN length(rtrim(text, ' ')) > text_limit THEN 'too_long'
                WHEN text_limit IS NOT NULL THEN NULL
                WHEN trim(text, ' ') = '' THEN 'empty_value'
                WHEN year(try_cast(value AS TIMESTAMP)) > 0 THEN NULL
                WHEN field_no = 1 THEN 'bad_date'
                ELSE 'bad_time'
           END AS fault
    FROM data_lines, range(1, 11) AS numbers(field_no)),
field_lists AS (
    SELECT upload_id, line_no, field_count, list(value ORDER BY field_no) AS v,
           if(field_count < 10, NULL, min(field_no) FILTER (fault IS NOT NULL)) AS faulty_field,
           if(field_count < 10, 'too_few_fields', arg_min(fault, field_no)) AS error,
           count(fault) FILTER (fault <> 'empty_value' OR field_no = 1) = 0 AS is_usable
    FROM fields GROUP BY upload_id, line_no, field_count),
parsed_lines AS (
    SELECT * EXCLUDE (v), try_cast(v[1] AS DATE) AS flight_date,
           v[2] AS airline, v[3] AS flight_num, v[4] AS origin, v[5] AS destination,
           try_cast(v[6] AS TIMESTAMP) AS sched_dep_ts,
           try_cast(v[7] AS TIMESTAMP) AS actual_dep_ts,
           try_cast(v[8] AS TIMESTAMP) AS sched_arr_ts,
           try_cast(v[9] AS TIMESTAMP) AS actual_arr_ts,
           v[10] AS tail_num
    FROM field_lists),
lines_of_good_files AS (
    SELECT * FROM parsed_lines QUALIFY count(error) OVER (PARTITION BY upload_id) = 0)"""


def exclude_rejected_batches(
    records: str, batch_col: str, reject_condition: str = "false"
) -> str:
    """Return SQL that drops batches with a duplicate leg or a row matching ``reject_condition``."""
    return f"""(
        SELECT * FROM {records} WHERE {batch_col} NOT IN (
            SELECT {batch_col} FROM {records} GROUP BY {batch_col}, {KEY}
            HAVING count(*) > 1 OR bool_or({reject_condition})))"""


def parse_log_events(table: str) -> str:
    """Return SQL that selects distinct log lines as ``event``; null for invalid JSON."""
    return f"(SELECT DISTINCT if(json_valid(line_text), line_text, NULL) AS event FROM {table})"


def to_utc(text: str) -> str:
    """Return SQL that converts an ISO timestamp with a zone offset to UTC."""
    offset = r"(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)"
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?" + offset
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END"""
