-- Each slot's bookings against the mean of the next two.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
)
SELECT fleet_id, station_id, slot_idx, n AS reservation_count,
    (lead(n, 1, 0) OVER station + lead(n, 2, 0) OVER station) / 2 AS next_mean,
    CASE WHEN next_mean > n::DOUBLE * 1.2 THEN 'rising' WHEN next_mean < n::DOUBLE * 0.8 THEN 'falling'
        ELSE 'stable' END AS trend
FROM board
WINDOW station AS (PARTITION BY station_id ORDER BY slot_idx)
