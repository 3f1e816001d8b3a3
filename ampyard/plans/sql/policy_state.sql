-- Each learning car's charge band and the four bands of each of its three nearest stations.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
), nearest AS (
    SELECT fleet_id, car_id, station_id, coalesce(c.x, 5) - s.x AS dx, coalesce(c.y, 5) - s.y AS dy,
        sqrt(dx * dx + dy * dy) AS distance_km,
        (row_number() OVER (PARTITION BY car_id ORDER BY round(distance_km, 9), station_id) - 1)::INT AS choice
    FROM car_states c JOIN stations s USING (fleet_id)
    QUALIFY choice < 3
), demand AS (
    SELECT station_id, base_price, capacity, sum(n) FILTER (slot_idx >= interval_idx) AS booked,
        sum(n) FILTER (slot_idx = interval_idx)::DOUBLE AS booked_now,
        coalesce(sum(n) FILTER (slot_idx - interval_idx IN (1, 2)), 0) / 2 AS booked_next
    FROM board JOIN fleets USING (fleet_id)
    GROUP BY station_id, base_price, capacity
), seen AS (
    SELECT car_id, list(station_id ORDER BY choice) AS top_stations, flatten(list([
        CASE WHEN coalesce(nullif(price, 0), base_price) < base_price * 0.9 THEN 0
            WHEN coalesce(nullif(price, 0), base_price) < base_price * 1.3 THEN 1 ELSE 2 END,
        CASE WHEN booked = 0 THEN 0 WHEN booked < capacity::DOUBLE * 0.6 THEN 1 ELSE 2 END,
        CASE WHEN distance_km < 3 THEN 0 WHEN distance_km < 7 THEN 1 ELSE 2 END,
        CASE WHEN booked_next > booked_now * 1.2 THEN 2 WHEN booked_next < booked_now * 0.8 THEN 0 ELSE 1 END
    ] ORDER BY choice)) AS bands
    FROM nearest JOIN demand USING (station_id) LEFT JOIN station_prices USING (station_id)
    GROUP BY car_id
)
SELECT fleet_id, car_id, coalesce(top_stations, []) AS top_stations,
    ([CASE WHEN current_soc < 0.3 THEN 0 WHEN current_soc < 0.5 THEN 1 ELSE 2 END]
        || coalesce(bands, []) || repeat([1], 12))[:13] AS state
FROM car_states JOIN fleets USING (fleet_id) LEFT JOIN seen USING (car_id)
WHERE car_group = 'ai'
