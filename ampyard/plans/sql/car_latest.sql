-- The report of each car that arrived last, with defaults and its charge band.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
)
SELECT fleet_id, car_id,
    CASE WHEN car_id ^@ 'h_car_' THEN 'heuristic' WHEN car_id ^@ 'a_car_' THEN 'ai' ELSE 'other' END AS policy,
    seq, ts, coalesce(current_soc, 0.5) AS soc,
    CASE WHEN soc < 0.15 THEN 'critical' WHEN soc < 0.4 THEN 'low'
        WHEN soc < 0.75 THEN 'good' ELSE 'high' END AS soc_band,
    coalesce(x, 5) AS x, coalesce(y, 5) AS y,
    coalesce(plugged_in, false) AS plugged_in, coalesce(in_transit, false) AS in_transit
FROM reports
