-- Each fleet's station settings rolled up.
SELECT fleet_id, count(station_id) AS station_count, coalesce(sum(capacity), 0)::BIGINT AS total_capacity,
    max(capacity) AS max_capacity, min(base_price) AS min_base_price, min(station_id) AS default_station_id,
    2.5 * min_base_price AS limit_below_30, 1.8 * min_base_price AS limit_below_50
FROM fleets LEFT JOIN stations USING (fleet_id)
GROUP BY fleet_id
