-- Four metrics of both policies per fleet, and their difference.
WITH facts AS (
    SELECT DISTINCT seq, fleet_id, car_id, if(car_group = 'ai', 'ai', 'heuristic') AS policy,
        if(action = 'START_CHARGING', nullif(charging_price, 0) * 2.75 / 1000, NULL) AS cost,
        reason ILIKE '%emergency%' AS emergency, coalesce(new_soc, 0) AS soc
    FROM charging_commands
    WHERE action IN ('START_CHARGING', 'STOP_CHARGING')
), metrics AS (
    SELECT fleet_id, policy, unnest(['charge_events', 'emergencies', 'avg_cost_eur', 'avg_soc_pct']) AS metric,
        unnest([count(cost), count(*) FILTER (emergency), avg(cost), 100 * avg(soc)]) AS figure
    FROM facts
    GROUP BY fleet_id, policy
)
SELECT fleet_id, metric,
    coalesce(max(figure) FILTER (policy = 'heuristic'), 0) AS heuristic,
    coalesce(max(figure) FILTER (policy = 'ai'), 0) AS ai,
    if(metric = 'charge_events', NULL, round(ai - heuristic, 10)) AS delta
FROM metrics
GROUP BY fleet_id, metric
