-- Reporting cars by charge band and by the label of their last command.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), commands AS (
    SELECT car_id, action, reason
    FROM charging_commands
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY seq DESC) = 1
)
SELECT fleet_id,
    CASE WHEN soc < 0.15 THEN 'critical' WHEN soc < 0.4 THEN 'low'
        WHEN soc < 0.75 THEN 'good' ELSE 'high' END AS soc_band,
    CASE
        WHEN action = 'START_CHARGING' THEN if(reason ILIKE '%emergency%', 'EMERGENCY', 'CHARGING')
        WHEN action = 'SET_TARGET' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%transit%' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%full%' THEN 'DEFERRED_FULL'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%price%' THEN 'DEFERRED_PRICE'
        ELSE 'IDLE'
    END AS decision,
    count(*) AS cars, count(*) FILTER (plugged_in) AS plugged_cars,
    sum(coalesce(current_battery_kwh, 0)) AS stored_kwh
FROM (SELECT *, coalesce(current_soc, 0) AS soc FROM reports) LEFT JOIN commands USING (car_id)
GROUP BY ALL
