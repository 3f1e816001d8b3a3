-- Each learner's entry in the newest status message that lists it.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), entries AS (
    SELECT fleet_id, seq,
        unnest(map_entries(try_cast(body->'/q_agent_stats/per_car' AS MAP(VARCHAR, JSON))), recursive := true)
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') = 'RESERVATION_STATUS'
)
SELECT fleet_id, key AS car_id, seq,
    try_cast((value->'epsilon')::VARCHAR AS DOUBLE) AS epsilon,
    try_cast((value->'steps')::VARCHAR AS BIGINT) AS steps,
    try_cast((value->'last_reward')::VARCHAR AS DOUBLE) AS last_reward,
    try_cast((value->'avg_reward')::VARCHAR AS DOUBLE) AS avg_reward
FROM entries
QUALIFY row_number() OVER (PARTITION BY fleet_id, key ORDER BY seq DESC) = 1
