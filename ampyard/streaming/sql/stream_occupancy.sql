-- A start that follows a stop at its station is an arrival, and a stop that follows a start a departure.
WITH starts AS (
    SELECT DISTINCT seq, fleet_id, station_id, car_id, 1 AS delta
    FROM charging_commands SEMI JOIN stations USING (station_id)
    WHERE action = 'START_CHARGING'
), stops AS (
    SELECT DISTINCT seq, fleet_id, visited.station_id, car_id, -1 AS delta
    FROM charging_commands JOIN (SELECT DISTINCT car_id, station_id FROM starts) visited USING (car_id)
    WHERE action = 'STOP_CHARGING'
), changes AS (
    SELECT * FROM (SELECT * FROM starts UNION ALL SELECT * FROM stops)
    QUALIFY delta <> lag(delta, 1, -1) OVER (PARTITION BY car_id, station_id ORDER BY seq)
)
SELECT *, sum(delta) OVER (PARTITION BY station_id ORDER BY seq)::BIGINT AS active_chargers FROM changes
