-- Each car's last known station, last announced slots and the label of its last command.
WITH history AS (
    SELECT fleet_id, car_id, max(seq) AS seq, arg_max(station_id, seq) AS station_id,
        arg_max(coalesce(reserved_slots, []), seq) FILTER (action IN ('START_CHARGING', 'STOP_CHARGING'))
            AS slots
    FROM charging_commands
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, car_id, station_id, coalesce(slots, []) AS reserved_slots, seq AS last_seq, reason,
    CASE
        WHEN action = 'START_CHARGING' THEN if(reason ILIKE '%emergency%', 'EMERGENCY', 'CHARGING')
        WHEN action = 'SET_TARGET' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%transit%' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%full%' THEN 'DEFERRED_FULL'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%price%' THEN 'DEFERRED_PRICE'
        ELSE 'IDLE'
    END AS decision
FROM history JOIN (SELECT DISTINCT seq, action, reason FROM charging_commands) USING (seq)
