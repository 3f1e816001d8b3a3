-- The 25 emptiest cars with reserved slots in each fleet and policy.
WITH planned AS (
    SELECT fleet_id, car_id, coalesce(current_soc, 1) AS soc,
        station_id AS plan_station_id, len(reserved_slots)::INT AS slot_count,
        CASE WHEN starts_with(car_id, 'h_car_') THEN 'heuristic'
            WHEN starts_with(car_id, 'a_car_') THEN 'ai' END AS policy
    FROM car_states JOIN car_plans USING (car_id)
)
SELECT fleet_id, policy,
    row_number() OVER (PARTITION BY fleet_id, policy ORDER BY soc, car_id)::INT AS urgency,
    car_id, soc, plan_station_id, slot_count
FROM planned
WHERE policy IS NOT NULL AND slot_count > 0
QUALIFY urgency <= 25
