-- Each station's entry in the newest price message that lists it.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), entries AS (
    SELECT seq, unnest(map_entries(try_cast(body->'stations' AS MAP(VARCHAR, JSON))), recursive := true)
    FROM objects
    WHERE topic = 'energy_data' AND (body->>'type') = 'DYNAMIC_PRICE'
), newest AS (
    SELECT key AS station_id, max(seq) AS seq, arg_max(value, seq) AS entry FROM entries GROUP BY key
)
SELECT fleet_id, station_id, seq,
    coalesce(try_cast((entry->'current_price')::VARCHAR AS DOUBLE), base_price) AS current_price,
    try_cast((entry->'instant_price')::VARCHAR AS DOUBLE) AS instant_price,
    try_cast((entry->'hist_price')::VARCHAR AS DOUBLE) AS hist_price,
    try_cast((entry->'peak_freq')::VARCHAR AS DOUBLE) AS peak_freq,
    try_cast((entry->'compound_boost')::VARCHAR AS BOOLEAN) AS compound_boost,
    if(json_type(entry->'price_state') = 'VARCHAR', entry->>'price_state', NULL) AS price_state,
    coalesce(try_cast((entry->'active_chargers')::VARCHAR AS INT), 0) AS active_chargers
FROM stations LEFT JOIN newest USING (station_id)
