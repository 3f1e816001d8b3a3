-- Meter readings, those at peak and the price they suggest, per station and hour of the day.
SELECT s.fleet_id, station_id, interval_idx // 4 AS hour_of_day, count(*) AS total_count,
    count(*) FILTER (active_chargers / greatest(s.capacity, 1) > 0.6) AS peak_count,
    if(total_count >= 4, s.base_price * (0.6 + 1.2 * peak_count / total_count), NULL) AS learned_price
FROM (SELECT DISTINCT * FROM price_updates) JOIN stations s USING (station_id)
GROUP BY s.fleet_id, station_id, hour_of_day, s.base_price
