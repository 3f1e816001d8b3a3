-- Each fleet's bookings and capacity-weighted price per slot.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
)
SELECT fleet_id, slot_idx, sum(n)::BIGINT AS reservation_count,
    sum(price * capacity) / greatest(sum(capacity), 1) AS projected_price
FROM board
GROUP BY fleet_id, slot_idx
