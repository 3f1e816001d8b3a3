-- The remaining slots of each plan against the five scheduling rules.
WITH claims AS (
    SELECT car_id, slot_idx,
        count(*) OVER (PARTITION BY station_id, slot_idx) > coalesce(capacity, 0) AS overloaded
    FROM (SELECT car_id, station_id, unnest(reserved_slots) AS slot_idx FROM car_plans)
    LEFT JOIN stations USING (station_id)
), remaining AS (
    SELECT *, slot_idx - row_number() OVER (PARTITION BY car_id ORDER BY slot_idx) AS run
    FROM claims JOIN car_states USING (car_id) JOIN fleets USING (fleet_id)
    WHERE slot_idx >= interval_idx
), totals AS (
    SELECT car_id, count(*) AS slots, count(DISTINCT run) AS runs, count(*) FILTER (overloaded) AS crowded,
        bool_or(slot_idx = interval_idx) AS begins_now
    FROM remaining
    GROUP BY car_id
)
SELECT fleet_id, car_id, current_battery_kwh + 2.75 * coalesce(slots, 0) AS end_kwh,
    end_kwh >= CASE WHEN current_soc < 0.15 THEN 24 WHEN current_soc < 0.4 THEN 36
        WHEN current_soc < 0.6 THEN 48 ELSE 60 END AS target_met,
    end_kwh <= 60 AS battery_ok,
    coalesce(runs, 0)::INT AS sessions,
    sessions <= greatest(0, 3 - coalesce(sessions_used, 0)) AS sessions_ok,
    current_soc >= 0.15 OR coalesce(begins_now, false) AS emergency_ok,
    coalesce(crowded, 0)::INT AS overloaded_slots,
    target_met AND battery_ok AND sessions_ok AND emergency_ok AND overloaded_slots = 0 AS passed
FROM car_plans JOIN car_states USING (car_id) JOIN fleets USING (fleet_id) LEFT JOIN totals USING (car_id)
WHERE current_soc IS NOT NULL AND current_battery_kwh IS NOT NULL
