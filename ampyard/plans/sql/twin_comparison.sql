-- Each cost-rule car beside the learning car with the same number.
WITH facts AS (
    SELECT DISTINCT seq, fleet_id, car_id, if(car_group = 'ai', 'ai', 'heuristic') AS policy,
        if(action = 'START_CHARGING', nullif(charging_price, 0) * 2.75 / 1000, NULL) AS cost,
        reason ILIKE '%emergency%' AS emergency, coalesce(new_soc, 0) AS soc
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
), cars AS (
    SELECT fleet_id, car_id[1] AS side, car_id[7:] AS pair_no, count(cost) AS charges,
        coalesce(sum(cost), 0) AS cost_eur, avg(cost) AS per_charge, count(*) FILTER (emergency) AS emergencies
    FROM facts
    WHERE regexp_full_match(car_id, '[ha]_car_[0-9]+')
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, pair_no, h.charges AS h_charges, a.charges AS a_charges, h.cost_eur AS h_cost_eur,
    a.cost_eur AS a_cost_eur, h.emergencies AS h_emergencies, a.emergencies AS a_emergencies,
    CASE WHEN abs(h.per_charge - a.per_charge) < 1e-9 THEN 'tie'
        WHEN h.per_charge < a.per_charge THEN 'heuristic' WHEN a.per_charge < h.per_charge THEN 'ai' END AS cheaper
FROM cars h JOIN cars a USING (fleet_id, pair_no)
WHERE h.side = 'h' AND a.side = 'a'
