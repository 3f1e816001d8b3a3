-- Every needy car against every station of its fleet; the lowest travel plus charging cost wins.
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
), cars AS (
    SELECT fleet_id, car_id, coalesce(x, 5) AS car_x, coalesce(y, 5) AS car_y,
        ceil((1 - current_soc) * 60 * 1.15 / 2.75)::INT AS slots_needed
    FROM car_states JOIN fleets USING (fleet_id)
    WHERE current_soc >= 0.15 AND current_soc < 0.5
), offers AS (
    SELECT car_id, station_id, list(slot_idx ORDER BY slot_idx) AS slots,
        any_value(0.4 * sqrt((car_x - x) * (car_x - x) + (car_y - y) * (car_y - y)) * base_price / 1000)
            AS travel_eur,
        sum(price * 2.75 / 1000) AS charge_eur
    FROM cars JOIN free USING (fleet_id)
    WHERE place <= slots_needed
    GROUP BY car_id, station_id, slots_needed
    HAVING count(*) = slots_needed
)
SELECT fleet_id, car_id, slots_needed, station_id, coalesce(slots, []) AS slots, travel_eur, charge_eur,
    travel_eur + charge_eur AS total_eur
FROM cars LEFT JOIN offers USING (car_id)
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY round(travel_eur + charge_eur, 9), station_id) = 1
