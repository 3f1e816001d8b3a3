-- Messages received, used and in error per fleet and topic.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), verdicts AS (
    SELECT seq, fleet_id, topic, payload,
        body IS NULL OR (topic = 'cars_real' AND (body->>'id') IS NULL) AS error,
        topic IN ('cars_real', 'charging_commands') OR (
            topic = 'energy_data' AND (body->>'type') = 'DYNAMIC_PRICE'
                AND (try_cast((body->'current_price')::VARCHAR AS DOUBLE) IS NOT NULL
                    OR len(json_keys(body->'stations')) > 0)
        ) AS usable
    FROM (SELECT DISTINCT * FROM topic_messages) LEFT JOIN objects USING (seq, fleet_id, topic)
)
SELECT fleet_id, topic, count(*) AS messages, count(*) FILTER (usable AND NOT error) AS used,
    count(*) FILTER (error) AS errors, max(seq) FILTER (error) AS last_error_seq,
    first(payload ORDER BY seq DESC) FILTER (error) AS last_error_payload
FROM verdicts
GROUP BY fleet_id, topic
