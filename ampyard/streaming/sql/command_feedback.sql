-- Each saved car after all of its commands, and its fleet's last announced clock.
WITH effects AS (
    SELECT fleet_id, car_id,
        arg_max(new_soc, seq) FILTER (action IN ('START_CHARGING', 'STOP_CHARGING')) AS new_soc,
        arg_max(action, seq) FILTER (action IN ('START_CHARGING', 'STOP_CHARGING')) AS last_action,
        arg_max([station_x, station_y], seq) FILTER (action = 'START_CHARGING' AND placed) AS parked,
        arg_max([station_x, station_y], seq) FILTER (action = 'SET_TARGET' AND placed) AS target,
        max(seq) FILTER (action = 'SET_TARGET' AND placed) < max(seq) FILTER (action = 'START_CHARGING') AS reached
    FROM (SELECT *, station_x + station_y IS NOT NULL AS placed FROM charging_commands)
    GROUP BY fleet_id, car_id
), clocks AS (
    SELECT fleet_id, arg_max(interval_idx, seq) AS slot, arg_max(day_of_week, seq) AS weekday
    FROM charging_commands
    GROUP BY fleet_id
)
SELECT fleet_id, car_id, coalesce(new_soc, current_soc) AS soc,
    coalesce(parked[1], x) AS x, coalesce(parked[2], y) AS y,
    if(reached, NULL, target[1]) AS target_x, if(reached, NULL, target[2]) AS target_y,
    coalesce(last_action = 'START_CHARGING', plugged_in, false) AS charging,
    coalesce(slot, 48) AS interval_idx, coalesce(weekday, 0) AS day_of_week
FROM car_states LEFT JOIN effects USING (fleet_id, car_id) LEFT JOIN clocks USING (fleet_id)
