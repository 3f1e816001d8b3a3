-- Bookings and plan slots that point nowhere or disagree.
WITH planned AS (
    SELECT station_id, unnest(reserved_slots) AS slot_idx, car_id, true AS in_plan FROM car_plans
), found AS (
    SELECT station_id, slot_idx, car_id, coalesce(in_plan, false) AS in_plan,
        coalesce(on_board, false) AS on_board
    FROM planned
    FULL JOIN (SELECT DISTINCT *, true AS on_board FROM bookings) USING (station_id, slot_idx, car_id)
)
SELECT station_id, slot_idx, car_id,
    CASE
        WHEN stations.fleet_id IS NULL THEN 'unknown_station'
        WHEN car_id NOT IN (SELECT car_id FROM car_states) THEN 'unknown_car'
        WHEN NOT in_plan THEN 'not_planned'
        WHEN NOT on_board AND slot_idx >= coalesce(interval_idx, 0) THEN 'not_booked'
    END AS problem,
    in_plan, on_board
FROM found LEFT JOIN stations USING (station_id) LEFT JOIN fleets USING (fleet_id)
WHERE problem IS NOT NULL
