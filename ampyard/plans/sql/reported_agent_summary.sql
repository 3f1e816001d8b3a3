-- The learning totals in each fleet's newest status message that has any.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), reports AS (
    SELECT fleet_id, seq, body->'q_agent_stats' AS stats
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') = 'RESERVATION_STATUS'
)
SELECT fleet_id, seq,
    try_cast((stats->'agent_count')::VARCHAR AS BIGINT) AS agent_count,
    try_cast((stats->'steps')::VARCHAR AS BIGINT) AS steps,
    try_cast((stats->'epsilon')::VARCHAR AS DOUBLE) AS epsilon,
    try_cast(stats->'reward_history' AS DOUBLE[]) AS reward_history
FROM reports
WHERE json_type(stats) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY fleet_id ORDER BY seq DESC) = 1
