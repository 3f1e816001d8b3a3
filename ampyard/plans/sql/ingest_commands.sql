-- The commands on the raw topic, with every field of the wrong JSON type as null.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
)
SELECT seq, fleet_id,
    make_timestamp(round(try_cast((body->'timestamp')::VARCHAR AS DECIMAL(28, 9)) * 1000000)::BIGINT) AS ts,
    if(json_type(body->'car_id') = 'VARCHAR', body->>'car_id', NULL) AS car_id,
    if(json_type(body->'group') = 'VARCHAR', body->>'group', NULL) AS car_group,
    if(json_type(body->'action') = 'VARCHAR', body->>'action', NULL) AS action,
    if(json_type(body->'station_id') = 'VARCHAR', body->>'station_id', NULL) AS station_id,
    try_cast((body->'station_x')::VARCHAR AS DOUBLE) AS station_x,
    try_cast((body->'station_y')::VARCHAR AS DOUBLE) AS station_y,
    try_cast((body->'interval_idx')::VARCHAR AS INT) AS interval_idx,
    try_cast((body->'day_of_week')::VARCHAR AS INT) AS day_of_week,
    if(json_type(body->'reason') = 'VARCHAR', body->>'reason', NULL) AS reason,
    try_cast((body->'power_kw')::VARCHAR AS DOUBLE) AS power_kw,
    try_cast((body->'charging_price')::VARCHAR AS DOUBLE) AS charging_price,
    try_cast((body->'reserved')::VARCHAR AS BOOLEAN) AS reserved,
    if(json_type(body->'reserved_slots') = 'ARRAY', try_cast(body->'reserved_slots' AS INT[]), NULL)
        AS reserved_slots,
    try_cast((body->'new_soc')::VARCHAR AS DOUBLE) AS new_soc
FROM objects
WHERE topic = 'charging_commands' AND car_id <> '' AND (body->>'type') IS DISTINCT FROM 'RESERVATION_STATUS'
