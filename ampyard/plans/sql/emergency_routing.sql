-- For each emergency, the nearest station that is free now, and its earliest free slots.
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
), open_now AS (
    SELECT fleet_id, station_id, x, y, list(slot_idx ORDER BY slot_idx) AS free_slots
    FROM free
    GROUP BY fleet_id, station_id, x, y
    HAVING bool_or(slot_idx = interval_idx)
), cars AS (
    SELECT fleet_id, car_id, coalesce(x, 5) AS car_x, coalesce(y, 5) AS car_y,
        ceil((0.5 - current_soc) * 60 / 2.75)::INT AS slots_needed
    FROM car_states JOIN fleets USING (fleet_id)
    WHERE current_soc < 0.15
)
SELECT fleet_id, car_id, slots_needed, station_id,
    sqrt((car_x - x) * (car_x - x) + (car_y - y) * (car_y - y)) AS distance_km,
    coalesce(free_slots[:slots_needed], []) AS slots
FROM cars LEFT JOIN open_now USING (fleet_id)
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY round(distance_km, 9), station_id) = 1
