-- Planned cars per station and slot in use, against the station's chargers.
SELECT fleet_id, station_id, slot_idx, count(*) AS planned_cars, least(planned_cars, capacity) AS used_chargers,
    planned_cars - used_chargers AS overflow,
    if(capacity = 0, 0, 100 * used_chargers // capacity)::INT AS load_pct,
    CASE WHEN capacity = 0 THEN 'high' WHEN used_chargers / capacity <= 0.4 THEN 'low'
        WHEN used_chargers / capacity <= 0.8 THEN 'mid' ELSE 'high' END AS load_band
FROM (SELECT station_id, unnest(reserved_slots) AS slot_idx FROM car_plans) JOIN stations USING (station_id)
GROUP BY fleet_id, station_id, slot_idx, capacity
