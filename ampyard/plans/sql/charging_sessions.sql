-- Runs of consecutive ticks whose last command is a start.
WITH deciding AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS tick_start
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id, tick_start ORDER BY seq DESC) = 1
), runs AS (
    SELECT *,
        epoch(tick_start) / 900 - row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY tick_start) AS run
    FROM deciding
    WHERE action = 'START_CHARGING'
), sessions AS (
    SELECT fleet_id, car_id, min(tick_start) AS session_start, count(*) AS ticks,
        first(station_id ORDER BY tick_start) AS station_id, count(DISTINCT station_id) AS station_count,
        sum(coalesce(charging_price, 0) * 2.75 / 1000) AS cost_eur
    FROM runs
    GROUP BY fleet_id, car_id, run
)
SELECT *,
    row_number() OVER (PARTITION BY fleet_id, car_id, session_start::DATE ORDER BY session_start)::INT
        AS day_session_no,
    day_session_no > 3 AS over_limit
FROM sessions
