-- Every car against every station of its fleet; the three nearest stay.
WITH nearest AS (
    SELECT fleet_id, car_id, station_id, coalesce(c.x, 5) - s.x AS dx, coalesce(c.y, 5) - s.y AS dy,
        sqrt(dx * dx + dy * dy) AS distance_km,
        (row_number() OVER (PARTITION BY car_id ORDER BY round(distance_km, 9), station_id) - 1)::INT AS choice
    FROM car_states c JOIN stations s USING (fleet_id)
    QUALIFY choice < 3
)
SELECT fleet_id, car_id, choice, station_id, distance_km FROM nearest
