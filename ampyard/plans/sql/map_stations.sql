-- Each station with its last known price and metered use, and their bands.
WITH points AS (
    SELECT s.*, coalesce(arg_max(current_price, seq), s.base_price) AS price,
        coalesce(arg_max(active_chargers, seq), 0) AS cars
    FROM stations s LEFT JOIN price_updates USING (station_id)
    GROUP BY s.station_id, s.fleet_id, s.station_name, s.x, s.y, s.base_price, s.capacity
)
SELECT fleet_id, station_id, station_name, x, y, capacity, price,
    CASE WHEN price > base_price * 1.4 THEN 'high' WHEN price <= base_price * 1.05 THEN 'low'
        ELSE 'mid' END AS price_band,
    cars AS active_chargers,
    CASE WHEN capacity = 0 OR cars = 0 THEN 'empty' WHEN cars / capacity <= 0.4 THEN 'low'
        WHEN cars / capacity <= 0.8 THEN 'mid' ELSE 'high' END AS occupancy_band
FROM points
