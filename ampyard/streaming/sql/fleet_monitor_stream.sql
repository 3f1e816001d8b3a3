-- Each reporting car's last raw report beside what its raw commands last said.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), reports AS (
    SELECT fleet_id, if(json_type(body->'id') = 'VARCHAR', body->>'id', NULL) AS car_id,
        coalesce(try_cast((body->'current_soc')::VARCHAR AS DOUBLE), 0) AS soc,
        coalesce(try_cast((body->'plugged_in')::VARCHAR AS BOOLEAN), false) AS plugged_in
    FROM objects
    WHERE topic = 'cars_real' AND car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), commands AS (
    SELECT fleet_id, if(json_type(body->'car_id') = 'VARCHAR', body->>'car_id', NULL) AS car_id,
        arg_max(nullif(if(json_type(body->'station_id') = 'VARCHAR', body->>'station_id', NULL), ''), seq)
            AS station_id,
        arg_max(coalesce(try_cast(body->'reserved_slots' AS INT[]), []), seq)
            FILTER ((body->>'action') IN ('START_CHARGING', 'STOP_CHARGING')) AS slots,
        first(body->>'action' ORDER BY seq DESC) AS action,
        first(if(json_type(body->'reason') = 'VARCHAR', body->>'reason', NULL) ORDER BY seq DESC) AS reason
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') IS DISTINCT FROM 'RESERVATION_STATUS'
    GROUP BY ALL
)
SELECT fleet_id, car_id, soc, plugged_in, station_id, coalesce(slots, []) AS reserved_slots,
    CASE
        WHEN action = 'START_CHARGING' THEN if(reason ILIKE '%emergency%', 'EMERGENCY', 'CHARGING')
        WHEN action = 'SET_TARGET' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%transit%' THEN 'TRANSIT'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%full%' THEN 'DEFERRED_FULL'
        WHEN action = 'STOP_CHARGING' AND reason ILIKE '%price%' THEN 'DEFERRED_PRICE'
        ELSE 'IDLE'
    END AS decision
FROM reports LEFT JOIN commands USING (fleet_id, car_id)
