-- Bookings, projected price and availability of every station and slot.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
)
SELECT fleet_id, station_id, slot_idx, printf('%02d:%02d', slot_idx // 4, slot_idx % 4 * 15) AS time_label,
    n AS reservation_count, price AS projected_price, n >= capacity AS is_full
FROM board
