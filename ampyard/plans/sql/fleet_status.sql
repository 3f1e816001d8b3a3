-- Each reporting car's charge band beside its last command and last known station.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), commands AS (
    SELECT car_id, arg_max(action, seq) AS action, first(reason ORDER BY seq DESC) AS reason,
        arg_max(station_id, seq) AS station_id
    FROM charging_commands
    GROUP BY car_id
)
SELECT fleet_id, car_id, coalesce(current_soc, 0) AS soc,
    CASE WHEN soc < 0.15 THEN 'critical' WHEN soc < 0.4 THEN 'low'
        WHEN soc < 0.75 THEN 'good' ELSE 'high' END AS soc_band,
    coalesce(current_battery_kwh, 0) AS battery_kwh, coalesce(plugged_in, false) AS plugged_in,
    CASE
        WHEN action = 'START_CHARGING' THEN if(reason ILIKE '%emergency%', 'EMERGENCY', 'CHARGING')
        WHEN action = 'SET_TARGET' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%transit%' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%full%' THEN 'DEFERRED_FULL'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%price%' THEN 'DEFERRED_PRICE'
        ELSE 'IDLE'
    END AS decision,
    reason, station_id
FROM reports LEFT JOIN commands USING (car_id)
