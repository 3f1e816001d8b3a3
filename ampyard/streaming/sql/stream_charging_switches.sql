-- The starts and stops that change a car's status, and how many commands the status before lasted.
WITH commands AS (
    SELECT DISTINCT seq, fleet_id, car_id, ts, reason, action = 'START_CHARGING' AS charging
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
), switches AS (
    SELECT *, row_number() OVER car AS place
    FROM commands
    WINDOW car AS (PARTITION BY fleet_id, car_id ORDER BY seq)
    QUALIFY charging <> lag(charging, 1, false) OVER car
)
SELECT * EXCLUDE (place), place - lag(place) OVER (PARTITION BY fleet_id, car_id ORDER BY seq) AS held_commands,
    coalesce(held_commands = 1, false) AS flapping
FROM switches
