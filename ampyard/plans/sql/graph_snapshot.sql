-- The nodes of the planning graph, with degrees counted from its links.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
), nodes AS (
    SELECT fleet_id, 'car' AS node_type, car_id AS node_id, coalesce(current_soc < 0.15, false) AS emergency,
        NULL::BIGINT AS reservation_count
    FROM car_states
    UNION ALL
    SELECT fleet_id, 'station', station_id, NULL, NULL FROM stations
    UNION ALL
    SELECT fleet_id, 'slot', station_id || ':slot:' || slot_idx, NULL, n FROM board
), links AS (
    SELECT 'car' AS source_type, car_id AS source, 'station' AS target_type, station_id AS target
    FROM car_states JOIN stations USING (fleet_id)
    UNION ALL
    SELECT 'station', station_id, 'slot', station_id || ':slot:' || slot_idx FROM board
    UNION ALL
    SELECT 'car', car_id, 'slot', station_id || ':slot:' || unnest(reserved_slots)
    FROM car_plans SEMI JOIN car_states USING (car_id) SEMI JOIN stations USING (station_id)
)
SELECT fleet_id, node_type, node_id,
    (SELECT count(*) FROM links WHERE source_type = node_type AND source = node_id) AS out_degree,
    (SELECT count(*) FROM links WHERE target_type = node_type AND target = node_id) AS in_degree,
    emergency, reservation_count
FROM nodes
