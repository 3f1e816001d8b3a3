-- Distance and travel cost from each car to each station of its fleet.
SELECT fleet_id, car_id, station_id, sqrt(dx * dx + dy * dy) AS distance_km,
    2 * distance_km * 0.2 * base_price / 1000 AS travel_eur
FROM (
    SELECT fleet_id, car_id, station_id, base_price, coalesce(c.x, 5) - s.x AS dx, coalesce(c.y, 5) - s.y AS dy
    FROM car_states c JOIN stations s USING (fleet_id)
)
