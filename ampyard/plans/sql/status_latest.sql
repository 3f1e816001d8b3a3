-- Each station's newest counts and newest non-empty curve in the status messages, slot by slot.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), statuses AS (
    SELECT fleet_id, seq,
        map_entries(try_cast(body->'reservation_counts_per_station' AS MAP(VARCHAR, JSON))) AS counted,
        map_entries(try_cast(body->'stations' AS MAP(VARCHAR, JSON))) AS listed
    FROM objects
    WHERE topic = 'charging_commands' AND (body->>'type') = 'RESERVATION_STATUS'
), counts AS (
    SELECT fleet_id, key AS station_id, max(seq) AS counts_seq, arg_max(value, seq) AS by_slot
    FROM (SELECT fleet_id, seq, unnest(counted, recursive := true) FROM statuses)
    WHERE json_type(value) = 'OBJECT'
    GROUP BY fleet_id, key
), curves AS (
    SELECT fleet_id, key AS station_id, max(seq) AS curve_seq,
        arg_max(value->'projected_prices', seq)::JSON::DOUBLE[] AS curve
    FROM (SELECT fleet_id, seq, unnest(listed, recursive := true) FROM statuses)
    WHERE json_array_length(value->'projected_prices') > 0
    GROUP BY fleet_id, key
)
SELECT fleet_id, station_id, slot_idx, coalesce((by_slot->>('/' || slot_idx))::INT, 0) AS reservation_count,
    curve[slot_idx + 1] AS projected_price, counts_seq, curve_seq
FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM counts FULL JOIN curves USING (fleet_id, station_id))
