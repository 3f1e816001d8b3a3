-- The car reports on the raw topic, with every field of the wrong JSON type as null.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
)
SELECT seq, fleet_id,
    make_timestamp(round(try_cast((body->'timestamp')::VARCHAR AS DECIMAL(28, 9)) * 1000000)::BIGINT) AS ts,
    if(json_type(body->'id') = 'VARCHAR', body->>'id', NULL) AS car_id,
    if(json_type(body->'group') = 'VARCHAR', body->>'group', NULL) AS car_group,
    try_cast((body->'current_soc')::VARCHAR AS DOUBLE) AS current_soc,
    try_cast((body->'current_battery_kwh')::VARCHAR AS DOUBLE) AS current_battery_kwh,
    try_cast((body->'priority')::VARCHAR AS INT) AS priority,
    try_cast((body->'plugged_in')::VARCHAR AS BOOLEAN) AS plugged_in,
    try_cast((body->'x')::VARCHAR AS DOUBLE) AS x,
    try_cast((body->'y')::VARCHAR AS DOUBLE) AS y,
    try_cast((body->'in_transit')::VARCHAR AS BOOLEAN) AS in_transit,
    try_cast((body->'target_x')::VARCHAR AS DOUBLE) AS target_x,
    try_cast((body->'target_y')::VARCHAR AS DOUBLE) AS target_y
FROM objects
WHERE topic = 'cars_real' AND car_id <> ''
