-- One row per raw price message and station; a message without stations speaks for the default one.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), messages AS (
    SELECT seq, fleet_id, body, try_cast((body->'interval_idx')::VARCHAR AS INT) AS interval_idx,
        map_entries(try_cast(body->'stations' AS MAP(VARCHAR, JSON))) AS entries
    FROM objects
    WHERE topic = 'energy_data'
), named AS (
    SELECT seq, fleet_id, interval_idx, unnest(entries, recursive := true) FROM messages
)
SELECT seq, fleet_id, key AS station_id, false AS legacy, interval_idx,
    try_cast((value->'current_price')::VARCHAR AS DOUBLE) AS current_price,
    try_cast((value->'active_chargers')::VARCHAR AS INT) AS active_chargers,
    try_cast((value->'capacity')::VARCHAR AS INT) AS capacity,
    try_cast((value->'base_price')::VARCHAR AS DOUBLE) AS base_price,
    if(json_type(value->'price_state') = 'VARCHAR', value->>'price_state', NULL) AS price_state
FROM named
UNION ALL
SELECT seq, fleet_id, station_id, true, interval_idx,
    try_cast((body->'current_price')::VARCHAR AS DOUBLE) AS price,
    try_cast((body->'active_chargers')::VARCHAR AS INT), NULL, NULL, NULL
FROM messages JOIN (SELECT fleet_id, min(station_id) AS station_id FROM stations GROUP BY fleet_id) USING (fleet_id)
WHERE coalesce(len(entries), 0) = 0 AND price IS NOT NULL
