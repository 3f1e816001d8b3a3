-- Pairs of plans at one known station with a slot in common.
SELECT fleet_id, station_id, a.car_id AS car_a, b.car_id AS car_b,
    list_sort(list_intersect(a.reserved_slots, b.reserved_slots)) AS shared_slots,
    len(shared_slots)::INT AS shared_count
FROM car_plans a JOIN car_plans b USING (station_id) JOIN stations USING (station_id)
WHERE a.car_id < b.car_id AND list_has_any(a.reserved_slots, b.reserved_slots)
