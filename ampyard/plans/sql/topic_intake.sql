-- Where each distinct message must land.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
)
SELECT seq, fleet_id, topic,
    CASE
        WHEN topic NOT IN ('cars_real', 'energy_data', 'charging_commands') THEN 'unknown_topic'
        WHEN body IS NULL THEN 'unreadable'
        WHEN topic = 'cars_real' THEN
            if(json_type(body->'id') = 'VARCHAR' AND (body->>'id') <> '', 'telemetry', 'no_car_id')
        WHEN topic = 'energy_data' THEN if((body->>'type') = 'DYNAMIC_PRICE', 'price', 'other_type')
        WHEN (body->>'type') = 'RESERVATION_STATUS' THEN 'status'
        WHEN json_type(body->'car_id') = 'VARCHAR' AND (body->>'car_id') <> '' THEN 'command'
        ELSE 'no_car_id'
    END AS outcome,
    outcome IN ('telemetry', 'price', 'status', 'command') AS accepted
FROM (SELECT DISTINCT seq, fleet_id, topic FROM topic_messages) LEFT JOIN objects USING (seq, fleet_id, topic)
