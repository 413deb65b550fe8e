"""DuckDB reference queries for the exact reports, run against a dataset's tables."""

from offblock.functions.sql import (
    DELAY_STATS,
    KEY,
    LEGS,
    ON_TIME_PCT,
    airport_kpi,
    mean,
    minutes,
    p90,
    percentage,
    ratio,
)

_MONTH_START = "date_trunc('month', flight_date)::DATE AS month_start"
_ROTATION_WINDOW = f"PARTITION BY tail_num ORDER BY sched_dep_ts, {KEY}"
_LEGS_WITH_INBOUND = f"""(
    SELECT *, lag(leg) OVER ({_ROTATION_WINDOW}) AS inbound
    FROM {LEGS} AS leg WHERE sched_dep_ts IS NOT NULL AND tail_num <> '')"""

ARRIVAL_KPI_BY_AIRPORT_DAY = f"""
SELECT flight_date, airport, count(*) AS flights, {mean("delay")} AS avg_arr_delay_min,
       {p90("delay")} AS p90_arr_delay_min, {ON_TIME_PCT} AS on_time_pct
FROM (SELECT flight_date, destination AS airport, coalesce(arr_delay_min, 0) AS delay FROM {LEGS})
GROUP BY flight_date, airport"""

PUNCTUALITY_CUBE = f"""
SELECT grouping(month_start, airline, origin)::INT AS grain, month_start, airline, origin,
       count(*) AS flights, {mean("delay")} AS avg_dep_delay_min, {ON_TIME_PCT} AS on_time_pct
FROM (SELECT *, {_MONTH_START} FROM {LEGS})
GROUP BY CUBE (month_start, airline, origin) HAVING flights > 0"""

WORST_ROUTES_PER_DAY = f"""
SELECT flight_date, origin, destination, count(*) AS flights, {mean("delay")} AS avg_dep_delay_min,
       (rank() OVER (PARTITION BY flight_date ORDER BY avg_dep_delay_min DESC))::INT AS place
FROM {LEGS} GROUP BY flight_date, origin, destination QUALIFY place <= 10"""

DELAY_HISTOGRAM = f"""
SELECT airline,
       CASE WHEN dep_delay_min IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early'
            WHEN delay <= 15 THEN '0-15' WHEN delay <= 30 THEN '16-30'
            WHEN delay <= 60 THEN '31-60' WHEN delay <= 180 THEN '61-180' ELSE 'over_180'
       END AS band,
       count(*) AS flights, sum(dep_delay_min)::BIGINT AS delay_minutes,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY airline)")} AS share_pct
FROM {LEGS} GROUP BY airline, band"""

DELAY_BY_HOUR_OF_WEEK = f"""
SELECT origin AS airport, isodow(sched_dep_ts)::INT AS day_of_week,
       hour(sched_dep_ts)::INT AS hour_of_day, count(*) AS flights,
       {mean("delay")} AS avg_dep_delay_min, {ON_TIME_PCT} AS on_time_pct
FROM {LEGS} WHERE sched_dep_ts IS NOT NULL GROUP BY airport, day_of_week, hour_of_day"""

ROUTE_TIME_RECOVERY = f"""
SELECT airline, origin, destination, count(*) AS flights,
       {mean("dep_delay_min - arr_delay_min")} AS avg_recovered_min,
       count(*) FILTER (delay > 15) AS late_departures,
       count(*) FILTER (delay > 15 AND arr_delay_min <= 15) AS recovered_flights
FROM {LEGS} WHERE dep_delay_min IS NOT NULL AND arr_delay_min IS NOT NULL
GROUP BY airline, origin, destination"""

AIRLINE_COMPLETION_BY_DAY = f"""
SELECT flight_date, airline, count(*) AS flights,
       count(sched_dep_ts) FILTER (coalesce(actual_dep_ts, actual_arr_ts) IS NULL)
           AS cancelled_flights,
       count(actual_dep_ts) FILTER (actual_arr_ts IS NULL) AS without_arrival,
       {percentage("flights - cancelled_flights", "flights")} AS completion_pct
FROM flight_legs GROUP BY flight_date, airline"""

ROUTE_DELAY_BY_WEEK = f"""
WITH weeks AS (
    SELECT date_trunc('week', flight_date)::DATE AS week_start, origin, destination,
           count(*) AS flights, {DELAY_STATS}
    FROM {LEGS} GROUP BY week_start, origin, destination)
SELECT weeks.*, (avg_dep_delay_min - avg_before)::DECIMAL(18,2) AS avg_change_min
FROM weeks LEFT JOIN (
    SELECT week_start + 7 AS week_start, origin, destination, avg_dep_delay_min AS avg_before
    FROM weeks
) USING (week_start, origin, destination)"""

AIRPORT_ROLLING_KPIS = f"""
SELECT days.flight_date, days.origin AS airport,
       count(DISTINCT leg.flight_date)::INT AS active_days, count(*) AS flights,
       {ON_TIME_PCT} AS on_time_pct, {p90("delay")} AS p90_dep_delay_min
FROM (SELECT DISTINCT flight_date, origin FROM flight_legs) AS days
JOIN {LEGS} AS leg
  ON leg.origin = days.origin AND leg.flight_date BETWEEN days.flight_date - 6 AND days.flight_date
GROUP BY days.flight_date, days.origin"""

AIRPORT_RANK_MOVES = f"""
WITH ranked AS (
    SELECT flight_date, airport, on_time_pct,
           (rank() OVER (PARTITION BY flight_date ORDER BY on_time_pct DESC))::INT AS place
    FROM {airport_kpi(LEGS)})
SELECT ranked.*, place_before - place AS places_gained
FROM ranked
LEFT JOIN (SELECT flight_date + 1 AS flight_date, airport, place AS place_before FROM ranked)
USING (flight_date, airport)"""

AIRPORT_DISRUPTION_SPELLS = f"""
WITH disrupted AS (
    SELECT origin AS airport, flight_date, count(*) AS legs, count(*) FILTER (delay > 15) AS late,
           sum(legs) OVER (PARTITION BY origin) AS all_legs,
           sum(late) OVER (PARTITION BY origin) AS all_late
    FROM {LEGS} GROUP BY origin, flight_date
    QUALIFY 100 * late * all_legs >= (100 * all_late + 15 * all_legs) * legs),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY airport ORDER BY flight_date))::INT AS n
    FROM disrupted)
SELECT airport, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*)::INT AS spell_days, sum(legs)::BIGINT AS flights, sum(late)::BIGINT AS late_flights
FROM numbered GROUP BY airport, flight_date - n"""

CHRONICALLY_LATE_FLIGHTS = f"""
WITH months AS (
    SELECT {_MONTH_START}, airline, flight_num, origin, destination, count(*) AS flights,
           count(*) FILTER (delay > 15) AS late_flights
    FROM {LEGS} GROUP BY ALL HAVING flights >= 10 AND 2 * late_flights > flights),
runs AS (
    SELECT *, (airline, flight_num, origin, destination) AS flight,
           12 * year(month_start) + month(month_start)
               - row_number() OVER (PARTITION BY flight ORDER BY month_start) AS run
    FROM months)
SELECT * EXCLUDE (flight, run),
       (row_number() OVER (PARTITION BY flight, run ORDER BY month_start))::INT AS months_running
FROM runs"""

AIRCRAFT_TURNAROUNDS = f"""
SELECT {KEY}, tail_num, {minutes("inbound.sched_arr_ts", "sched_dep_ts")} AS sched_ground_min,
       {minutes("inbound.actual_arr_ts", "actual_dep_ts")} AS actual_ground_min,
       inbound.arr_delay_min AS inbound_delay_min, inbound.destination = origin AS same_airport
FROM {_LEGS_WITH_INBOUND} WHERE inbound IS NOT NULL"""

AIRCRAFT_DAILY_UTILIZATION = f"""
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', actual_dep_ts)::TIMESTAMP, actual_arr_ts,
                           INTERVAL 1 DAY)) AS midnight
    FROM flight_legs WHERE tail_num <> '' AND actual_arr_ts > actual_dep_ts),
parts AS (
    SELECT tail_num, midnight::DATE AS busy_date,
           epoch_us(greatest(actual_dep_ts, midnight)) AS since,
           epoch_us(least(actual_arr_ts, midnight + INTERVAL 1 DAY)) AS till
    FROM days),
added AS (
    SELECT *, greatest(till - greatest(since, max(till) OVER (
        PARTITION BY tail_num, busy_date ORDER BY since
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS micros
    FROM parts)
SELECT tail_num, busy_date, count(*) AS flights, {ratio("sum(micros)", "60000000", 6)} AS busy_min
FROM added GROUP BY tail_num, busy_date"""

DELAY_PROPAGATION_CHAINS = f"""
WITH late AS (
    SELECT *, (inbound.delay > 15 AND inbound.arr_delay_min > 15 AND inbound.destination = origin
               AND inbound.flight_date = flight_date) IS NOT TRUE AS is_root
    FROM {_LEGS_WITH_INBOUND} WHERE delay > 15),
chained AS (SELECT *, sum(is_root::INT) OVER ({_ROTATION_WINDOW}) AS chain_no FROM late)
SELECT {KEY}, tail_num, count(*) OVER whole AS chain_legs, delay AS root_delay_min,
       (sum(delay) OVER whole - delay)::BIGINT AS knock_on_min
FROM chained WINDOW whole AS (PARTITION BY tail_num, chain_no)
QUALIFY is_root AND chain_legs > 1"""

AIRPORT_DEPARTURE_BACKLOG = """
WITH overdue AS (SELECT * FROM flight_legs WHERE actual_dep_ts > sched_dep_ts),
moments AS (
    SELECT flight_date, origin, sched_dep_ts AS moment, count(*) AS due FROM overdue GROUP BY ALL),
backlogs AS (
    SELECT flight_date, origin, moment, due, count(*) AS backlog
    FROM moments JOIN overdue USING (flight_date, origin)
    WHERE sched_dep_ts <= moment AND moment < actual_dep_ts GROUP BY ALL)
SELECT flight_date, origin AS airport, sum(due)::BIGINT AS overdue_flights,
       max(backlog) AS peak_backlog, first(moment ORDER BY backlog DESC, moment) AS peak_at
FROM backlogs GROUP BY flight_date, origin"""

WAIT_AFTER_CANCELLATION = f"""
SELECT {KEY}, next_dep_ts, {minutes("sched_dep_ts", "next_dep_ts")} AS wait_min
FROM (
    SELECT *, (
        SELECT min(other.actual_dep_ts) FROM flight_legs AS other
        WHERE other.origin = leg.origin AND other.destination = leg.destination
          AND other.actual_dep_ts >= leg.sched_dep_ts
    ) AS next_dep_ts
    FROM flight_legs AS leg
    WHERE sched_dep_ts IS NOT NULL AND actual_dep_ts IS NULL AND actual_arr_ts IS NULL)"""

MISSED_CONNECTIONS = """
SELECT a.flight_date, a.destination AS airport, a.airline, count(*) AS connections,
       count(*) FILTER (a.actual_arr_ts IS NULL OR b.actual_dep_ts IS NULL) AS unknown_connections,
       count(*) FILTER (b.actual_dep_ts < a.actual_arr_ts + INTERVAL 30 MINUTE) AS missed
FROM flight_legs AS a JOIN flight_legs AS b
  ON a.flight_date = b.flight_date AND a.airline = b.airline
 AND a.destination = b.origin AND b.destination <> a.origin
 AND b.sched_dep_ts >= a.sched_arr_ts + INTERVAL 30 MINUTE
 AND b.sched_dep_ts <= a.sched_arr_ts + INTERVAL 120 MINUTE
GROUP BY ALL"""

ROUTE_NETWORK_COMPONENTS = """
WITH RECURSIVE links(airline, here, there) AS (
    SELECT airline, origin, destination FROM flight_legs
    UNION
    SELECT airline, destination, origin FROM flight_legs),
reach(airline, airport, here) AS (
    SELECT airline, here, here FROM links
    UNION
    SELECT airline, airport, there FROM reach JOIN links USING (airline, here))
SELECT airline, airport, min(here) AS component, count(*) AS component_airports
FROM reach GROUP BY airline, airport"""

EARLIEST_ARRIVAL_FROM_HUB = """
WITH RECURSIVE hub AS (
    SELECT origin FROM flight_legs GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
flown AS (SELECT * FROM flight_legs WHERE actual_arr_ts > actual_dep_ts),
journeys(flight_date, origin, arrived, legs) AS (
    SELECT flight_date, destination, actual_arr_ts, 1 FROM flown JOIN hub USING (origin)
    UNION
    SELECT flight_date, destination, actual_arr_ts, legs + 1
    FROM journeys JOIN flown USING (flight_date, origin)
    WHERE actual_dep_ts >= arrived + INTERVAL 30 MINUTE)
SELECT flight_date, origin AS airport, min(arrived) AS earliest_arr_ts, min(legs) AS fewest_legs
FROM journeys ANTI JOIN hub USING (origin) GROUP BY flight_date, origin"""

APPROX_FREQUENT_LATE_ROUTES = f"""
SELECT origin, destination, count(*) AS late_flights,
       (sum(count(*)) OVER ())::BIGINT AS all_late_flights
FROM {LEGS} WHERE delay > 15
GROUP BY origin, destination QUALIFY late_flights >= 0.001 * all_late_flights"""
