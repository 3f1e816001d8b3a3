-- Each station's cheapest free slots for needs of 1 to 22 slots.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
), free AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY price, slot_idx) AS place
    FROM board JOIN fleets USING (fleet_id)
    WHERE slot_idx >= interval_idx AND n < capacity
), needs AS (
    SELECT fleet_id, station_id, unnest(range(1, 23))::INT AS slots_needed FROM stations JOIN fleets USING (fleet_id)
)
SELECT needs.fleet_id, needs.station_id, slots_needed,
    coalesce(list(slot_idx ORDER BY slot_idx) FILTER (slot_idx IS NOT NULL), []) AS slots,
    count(slot_idx) = slots_needed AS complete, coalesce(sum(price * 2.75 / 1000), 0) AS charge_eur
FROM needs LEFT JOIN free ON free.station_id = needs.station_id AND place <= slots_needed
GROUP BY needs.fleet_id, needs.station_id, slots_needed
