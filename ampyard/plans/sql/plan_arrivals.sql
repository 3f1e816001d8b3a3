-- Each planned car's distance to its station, its next position and its ticks to go.
WITH trips AS (
    SELECT c.fleet_id, car_id, station_id, coalesce(c.x, 5) AS car_x, coalesce(c.y, 5) AS car_y, s.x, s.y
    FROM car_states c JOIN car_plans USING (car_id) JOIN stations s USING (station_id)
)
SELECT fleet_id, car_id, station_id,
    sqrt((car_x - x) * (car_x - x) + (car_y - y) * (car_y - y)) AS distance_km, distance_km <= 0.3 AS arrived,
    if(arrived, x, greatest(0, least(20, car_x + (x - car_x) / distance_km * 0.2))) AS next_x,
    if(arrived, y, greatest(0, least(20, car_y + (y - car_y) / distance_km * 0.2))) AS next_y,
    if(arrived, 1, 1 + ceil((distance_km - 0.3) / 0.2))::INT AS eta_ticks
FROM trips
