-- Each car's planning turn, its cause to replan and its need.
SELECT fleet_id, car_id, row_number() OVER (PARTITION BY fleet_id ORDER BY soc, car_id) AS turn,
    CASE
        WHEN coalesce(len(reserved_slots), 0) = 0 THEN 'no_plan'
        WHEN planned_soc - soc >= 0.1 THEN 'soc_drop'
        WHEN interval_idx - planned_at_idx >= 16 THEN 'periodic'
        WHEN list_max(reserved_slots) < interval_idx THEN 'past'
        ELSE 'keep'
    END AS cause,
    (CASE WHEN soc < 0.15 THEN 0.5 WHEN soc < 0.5 THEN 1 ELSE -1 END)::DOUBLE AS target_soc,
    (CASE WHEN soc < 0.15 THEN ceil((0.5 - soc) * 60 / 2.75)
        WHEN soc < 0.5 THEN ceil((1 - soc) * 60 * 1.15 / 2.75) ELSE 0 END)::INT AS slots_needed
FROM (SELECT *, coalesce(current_soc, 1) AS soc FROM car_states)
JOIN fleets USING (fleet_id)
LEFT JOIN car_plans USING (car_id)
