-- The status curve in force at each fleet's last three eight-hour boundaries of the price feed.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), beats AS (
    SELECT fleet_id, seq, coalesce(try_cast((body->'interval_idx')::VARCHAR AS INT), 0) AS slot,
        lag(slot) OVER (PARTITION BY fleet_id ORDER BY seq) AS previous_slot
    FROM objects
    WHERE topic = 'energy_data' AND (body->>'type') = 'DYNAMIC_PRICE'
        AND (try_cast((body->'current_price')::VARCHAR AS DOUBLE) IS NOT NULL
            OR len(json_keys(body->'stations')) > 0)
), statuses AS (
    SELECT fleet_id, seq, try_cast(body->'projected_prices' AS DOUBLE[]) AS curve
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') = 'RESERVATION_STATUS'
), snapshots AS (
    SELECT b.fleet_id, b.seq AS boundary_seq, slot, curve,
        row_number() OVER (PARTITION BY b.fleet_id ORDER BY b.seq DESC)::INT AS recency
    FROM beats b
    JOIN statuses s ON s.seq = (SELECT max(seq) FROM statuses WHERE fleet_id = b.fleet_id AND seq < b.seq)
    WHERE slot % 32 = 0 AND slot <> previous_slot AND len(curve) = 96
)
SELECT fleet_id, boundary_seq, recency, printf('%02d:%02d', slot // 4, slot % 4 * 15) AS time_label,
    unnest(range(96))::INT AS slot_idx, unnest(curve) AS projected_price
FROM snapshots
WHERE recency <= 3
