-- Each saved car as two fresh twins, one per policy.
SELECT prefix || ('0x' || sha256(car_id)[:16])::UBIGINT AS car_id, fleet_id, policy AS car_group, current_soc,
    current_battery_kwh, priority, false AS plugged_in, x, y, false AS managed, false AS emergency_charging,
    false AS was_charging, 0 AS sessions_used, car_id AS source_car_id
FROM (SELECT *, unnest(['heuristic', 'ai']) AS policy, unnest(['h_car_', 'a_car_']) AS prefix FROM car_states)
