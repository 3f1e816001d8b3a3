-- What packing and restoring must give back: the bookings at known stations, by station and slot.
SELECT station_id || ':' || slot_idx AS board_key, fleet_id, station_id, slot_idx,
    list(car_id ORDER BY car_id) AS car_ids, count(*)::INT AS reservation_count
FROM bookings JOIN stations USING (station_id)
GROUP BY fleet_id, station_id, slot_idx
